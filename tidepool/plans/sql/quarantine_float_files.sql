-- Float files that cannot be loaded, with the first failing reason
SELECT DISTINCT source_file,
       CASE WHEN juld IS NULL THEN 'no_time'
            WHEN NOT (isfinite(latitude) AND isfinite(longitude)) THEN 'no_position'
            ELSE 'ragged_levels' END AS reason
FROM float_profiles
WHERE juld IS NULL OR NOT (isfinite(latitude) AND isfinite(longitude))
   OR len(temp) <> len(pres) OR len(psal) <> len(pres)
   OR length(pres_qc) <> len(pres) OR length(temp_qc) <> len(pres) OR length(psal_qc) <> len(pres)

-- Files lacking cells of their product grid
WITH g AS (SELECT *, CAST(regexp_extract(source_file, '_t(\d+)', 1) AS INTEGER) AS tile FROM grid_slices
           QUALIFY issued = max(issued) OVER (PARTITION BY source_file)),
la AS (SELECT DISTINCT product, level, tile, unnest(lat) AS v FROM g),
lo AS (SELECT DISTINCT product, level, tile, unnest(lon) AS v FROM g),
ref AS (SELECT product, level, tile, (SELECT count(*) FROM la WHERE la.product = x.product AND la.level = x.level AND la.tile = x.tile)
          * (SELECT count(*) FROM lo WHERE lo.product = x.product AND lo.level = x.level AND lo.tile = x.tile) AS n_ref
        FROM (SELECT DISTINCT product, level, tile FROM g) x),
own AS (SELECT source_file, product, level, tile, len(list_distinct(lat)) * len(list_distinct(lon)) AS n_own FROM g)
SELECT own.source_file, ref.n_ref - own.n_own AS n_missing
FROM own JOIN ref USING (product, level, tile) WHERE ref.n_ref - own.n_own > 0

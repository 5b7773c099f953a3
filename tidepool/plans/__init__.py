"""End-to-end jobs over the stored tables.

Each public function takes a session and the folder holding the input tables
and returns the job's result as a DataFrame; jobs that maintain stored
outputs write them under the session's shared work folder first and return
what they wrote.
"""

-- uses: ingest_ratings_csv
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status IN ('malformed', 'missing_id', 'bad_stars')) AS n_rejected
FROM ingest_ratings_csv JOIN inbox_lines USING (line_id)
GROUP BY file_name

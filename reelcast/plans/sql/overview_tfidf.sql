SELECT split, id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY split, id)) AS weight
FROM (
    SELECT split, id, term, (1 + ln(count(*))) * idf AS raw
    FROM terms JOIN kept_terms USING (term)
    GROUP BY split, id, term, idf
)

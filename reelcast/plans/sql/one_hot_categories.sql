WITH entries AS (
    SELECT split, id, 1.0::DOUBLE AS value, unnest([
        'original_language=' || coalesce(original_language, 'null'),
        'status=' || coalesce(status, 'null'),
        'belongs_to_collection=' || if(belongs_to_collection IS NULL, 'null', 'not null'),
        'homepage=' || if(homepage IS NULL, 'null', 'not null'),
        'imdb_id=' || if(imdb_id IS NULL, 'null', 'not null'),
        'poster_path=' || if(poster_path IS NULL, 'null', 'not null')
    ]) AS feature
    FROM films
    UNION ALL SELECT split, id, x, column_name FROM numbers WHERE column_name IN ('budget', 'popularity', 'runtime')
)
SELECT split, id, feature, feature_no, value
FROM entries
JOIN (
    SELECT feature, row_number() OVER (ORDER BY feature)::INT AS feature_no FROM entries WHERE split = 'train' GROUP BY feature
) USING (feature)
WHERE value != 0

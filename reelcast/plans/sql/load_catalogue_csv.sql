-- What a trip through CSV does: texts that read as missing and non-finite numbers come back null.
WITH missing(tokens) AS (VALUES (['', '#N/A', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan'])),
loaded AS (
    SELECT split, row_number() OVER (PARTITION BY split ORDER BY id) - 1 AS record_no, id, budget, revenue,
           CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
           CASE WHEN isfinite(runtime) THEN runtime END AS runtime,
           list_transform(
               [belongs_to_collection, genres, homepage, imdb_id, original_language, original_title, overview,
                poster_path, production_companies, production_countries, release_date, spoken_languages, status,
                tagline, title, keywords, cast_list, crew_list],
               lambda cell: CASE WHEN NOT list_contains(tokens, cell) THEN cell END) AS texts
    FROM films, missing
)
SELECT loaded.split, record_no, id, texts[1] AS belongs_to_collection, budget, texts[2] AS genres, texts[3] AS homepage,
       texts[4] AS imdb_id, texts[5] AS original_language, texts[6] AS original_title, texts[7] AS overview, popularity,
       texts[8] AS poster_path, texts[9] AS production_companies, texts[10] AS production_countries,
       texts[11] AS release_date, runtime, texts[12] AS spoken_languages, texts[13] AS status, texts[14] AS tagline,
       texts[15] AS title, texts[16] AS keywords, texts[17] AS cast_list, texts[18] AS crew_list, revenue,
       agreed.imdb_id IS NOT NULL AS matched, popularity2, rating, total_votes
FROM loaded
LEFT JOIN (
    SELECT * FROM (SELECT DISTINCT * FROM ratings) QUALIFY count(*) OVER (PARTITION BY split, imdb_id) = 1
) agreed ON loaded.split = agreed.split AND texts[4] = agreed.imdb_id

-- Views that the job statements build on.
WITH films AS (
    SELECT 'train' AS split, * FROM films_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM films_test
),
ratings AS (
    SELECT split, imdb_id,
           CASE WHEN isfinite(popularity2) THEN popularity2 END AS popularity2,
           CASE WHEN isfinite(rating) THEN rating END AS rating,
           CASE WHEN isfinite(total_votes) THEN total_votes END AS total_votes
    FROM (SELECT 'train' AS split, * FROM ratings_train UNION ALL SELECT 'test', * FROM ratings_test)
    WHERE imdb_id IS NOT NULL
),
rated_films AS (
    SELECT films.*, agreed.imdb_id IS NOT NULL AS matched, popularity2, rating, total_votes
    FROM films
    LEFT JOIN (
        SELECT * FROM (SELECT DISTINCT * FROM ratings) QUALIFY count(*) OVER (PARTITION BY split, imdb_id) = 1
    ) agreed ON films.split = agreed.split AND films.imdb_id = agreed.imdb_id
),
numbers AS (
    SELECT split, id, column_name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (
        SELECT split, id, budget::DOUBLE AS budget, popularity, runtime, revenue::DOUBLE AS revenue,
               length(coalesce(title, ''))::DOUBLE AS len_title,
               length(coalesce(original_title, ''))::DOUBLE AS len_original_title,
               length(coalesce(tagline, ''))::DOUBLE AS len_tagline,
               length(coalesce(overview, ''))::DOUBLE AS len_overview
        FROM films
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        budget, popularity, runtime, revenue, len_title, len_original_title, len_tagline, len_overview
    ))
),
transformed_numbers AS (
    SELECT *,
           CASE WHEN transform = 'identity' THEN x
                WHEN transform = 'ln1p' AND x > -1 THEN ln(1 + x)
                WHEN transform = 'ln' AND x > 0 THEN ln(x)
                WHEN transform = 'log2' AND x > 0 THEN log2(x)
                WHEN transform = 'log10' AND x > 0 THEN log10(x) END AS y
    FROM (SELECT *, unnest(['identity', 'ln', 'ln1p', 'log2', 'log10']) AS transform FROM numbers)
),
skews AS (
    SELECT column_name, transform, count(y) AS n, count(x) - count(y) AS n_outside,
           CASE WHEN count(y) < 3 THEN NULL
                WHEN min(y) = max(y) THEN 0
                ELSE avg(d * d * d) / pow(avg(d * d), 1.5) * sqrt(count(y) * (count(y) - 1)) / (count(y) - 2) END AS skewness
    FROM (SELECT *, y - avg(y) OVER (PARTITION BY column_name, transform) AS d FROM transformed_numbers)
    GROUP BY column_name, transform
),
given_cells AS (
    SELECT split, id, column_name, cell
    FROM films UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        original_language, status, release_date, genres, production_companies, production_countries, spoken_languages,
        keywords, cast_list, crew_list
    ))
),
modes AS (
    SELECT column_name, cell AS commonest FROM given_cells WHERE cell IS NOT NULL GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
),
-- Every text cell twice: as given, and with a null replaced by its column's commonest text.
cells AS (
    SELECT false AS filled, * FROM given_cells
    UNION ALL
    SELECT true, split, id, column_name, coalesce(cell, commonest) FROM given_cells LEFT JOIN modes USING (column_name)
),
dates AS (
    SELECT filled, split, id, cell, part[3] AS year_text,
           CASE WHEN regexp_full_match(cell, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})') AND full_year > '1000'
                THEN try_cast(concat_ws('-', full_year, part[1], part[2]) AS DATE) END AS month_first,
           CASE WHEN regexp_full_match(cell, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') AND part[1] > '1000'
                THEN try_cast(replace(cell, '/', '-') AS DATE) END AS year_first
    FROM (
        SELECT *, string_split(cell, '/') AS part,
               CASE WHEN length(part[3]) = 4 THEN '' WHEN part[3] <= '19' THEN '20' ELSE '19' END || part[3] AS full_year
        FROM cells WHERE column_name = 'release_date'
    )
),
-- A list is cut into tokens; it is whole if their shapes (s: string, v: other value) spell a list of records.
list_tokens AS (
    SELECT *, regexp_extract_all(cell, $$'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*"|None|-?[0-9.]+|\S$$) AS tokens,
           CASE column_name WHEN 'production_countries' THEN 'iso_3166_1'
                            WHEN 'spoken_languages' THEN 'iso_639_1' ELSE 'name' END AS item_key,
           array_to_string(list_transform(tokens, lambda t:
               CASE WHEN length(t) > 1 AND t[1] IN ('''', '"') THEN 's'
                    WHEN regexp_full_match(t, 'None|-?[0-9.]+') THEN 'v'
                    WHEN t IN ('s', 'v') THEN '?' ELSE t END), '') AS shape
    FROM cells WHERE column_name NOT IN ('original_language', 'status', 'release_date')
),
lists AS (
    SELECT filled, split, id, column_name,
           CASE WHEN cell IS NULL THEN 'null'
                WHEN regexp_full_match(shape, '\[(\{(s:[sv],)*(s:[sv])?\},)*(\{(s:[sv],)*(s:[sv])?\})?\]') THEN 'ok'
                ELSE 'broken' END AS state,
           CASE WHEN state = 'ok' THEN len(list_filter(tokens, lambda t: t = '{'))::INT END AS n_records,
           CASE WHEN state = 'ok' THEN list_transform(
               list_filter(tokens, lambda t, i: i > 2 AND tokens[i - 1] = ':' AND tokens[i - 2][2:-2] = item_key AND t != 'None'),
               lambda t: coalesce(array_to_string(list_transform(
                   regexp_extract_all(t[2:-2], '\\x..|\\u.{4}|\\U.{8}|\\.|[^\\]+'),
                   lambda p: CASE WHEN p[1] != '\' THEN p
                                  WHEN length(p) > 2 THEN chr(('0x' || p[3:])::INT)
                                  ELSE translate(p[2], 'tnr', chr(9) || chr(10) || chr(13)) END), ''), '')) END AS item_values
    FROM list_tokens
),
items AS (
    SELECT split, id, column_name, unnest(item_values) AS item FROM lists WHERE NOT filled
),
top_sizes(column_name, k) AS (
    VALUES ('production_countries', 20), ('spoken_languages', 20), ('production_companies', 35), ('keywords', 35),
           ('cast_list', 40), ('crew_list', 40)
),
top_items AS (
    SELECT column_name, item, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, item)::INT AS item_rank,
           count(*) AS n_occurrences
    FROM items JOIN top_sizes USING (column_name) GROUP BY column_name, item, k QUALIFY item_rank <= k
),
terms AS (
    SELECT split, id, unnest(words || list_transform(words[2:], lambda word, i: words[i] || ' ' || word)) AS term
    FROM (
        -- DuckDB lower-cases letter by letter; full Unicode rules differ for the dotted I and the final sigma.
        SELECT split, id, regexp_extract_all(lower(regexp_replace(
                   replace(overview, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'
               )), '[\p{L}\p{N}_]+') AS words
        FROM films
    )
),
kept_terms AS (
    SELECT term, count(DISTINCT id) AS n_films,
           ln((1 + (SELECT count(*) FROM films_train)) / (1 + count(DISTINCT id))) + 1 AS idf
    FROM terms WHERE split = 'train' GROUP BY term HAVING n_films >= 5
),
winning_fixes AS (
    SELECT film_id AS id, field_name, fix_id, new_value FROM film_fixes
    WHERE new_value IS NOT NULL
      AND field_name IN ('spoken_languages', 'genres', 'release_date', 'original_language', 'status')
    QUALIFY row_number() OVER (PARTITION BY film_id, field_name ORDER BY fixed_at DESC NULLS LAST, fix_id DESC) = 1
),
scores AS (
    SELECT id, split, revenue,
           CASE WHEN isfinite(pred_a) THEN pred_a END AS a,
           CASE WHEN isfinite(pred_b) THEN pred_b END AS b,
           CASE WHEN isfinite(pred_c) THEN pred_c END AS c
    FROM stacked_scores
),
model_scores AS (
    SELECT model, revenue, ln(1 + revenue::DOUBLE) AS y, score
    FROM (VALUES ('a'), ('b'), ('c')) models(model)
    LEFT JOIN (
        SELECT * FROM scores UNPIVOT (score FOR model IN (a, b, c)) WHERE split = 'train' AND revenue >= 0
    ) USING (model)
),
decoded_trials AS (
    SELECT trial_id, search_id, learner, CASE WHEN isfinite(loss) THEN loss END AS loss,
           CASE WHEN picks.learning_rate >= 0 THEN s.learning_rate[picks.learning_rate + 1] END AS learning_rate,
           CASE WHEN picks.n_trees >= 0 THEN s.n_trees[picks.n_trees + 1] END AS n_trees,
           CASE WHEN picks.max_depth >= 0 THEN s.max_depth[picks.max_depth + 1] END AS max_depth,
           CASE WHEN picks.subsample >= 0 THEN s.subsample[picks.subsample + 1] END AS subsample,
           CASE WHEN picks.colsample >= 0 THEN s.colsample[picks.colsample + 1] END AS colsample,
           CASE WHEN picks.min_leaf_rows >= 0 THEN s.min_leaf_rows[picks.min_leaf_rows + 1] END AS min_leaf_rows
    FROM (SELECT DISTINCT * FROM search_trials) LEFT JOIN search_spaces s USING (learner)
)

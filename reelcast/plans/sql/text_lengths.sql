SELECT split, id,
       coalesce(length(title), 0)::INT AS len_title,
       coalesce(len(string_split(nullif(title, ''), ' ')), 0)::INT AS words_title,
       coalesce(length(original_title), 0)::INT AS len_original_title,
       coalesce(len(string_split(nullif(original_title, ''), ' ')), 0)::INT AS words_original_title,
       coalesce(length(tagline), 0)::INT AS len_tagline,
       coalesce(len(string_split(nullif(tagline, ''), ' ')), 0)::INT AS words_tagline,
       coalesce(length(overview), 0)::INT AS len_overview,
       coalesce(len(string_split(nullif(overview, ''), ' ')), 0)::INT AS words_overview
FROM films

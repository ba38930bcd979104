SELECT term, row_number() OVER (ORDER BY term) AS term_no, n_films, idf FROM kept_terms

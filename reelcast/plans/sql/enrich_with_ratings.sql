SELECT split, id, imdb_id, revenue, matched, popularity2, rating, total_votes FROM rated_films

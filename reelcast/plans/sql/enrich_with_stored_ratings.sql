SELECT split, id, imdb_id, matched, popularity2, rating, total_votes FROM rated_films

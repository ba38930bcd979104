SELECT id, (ntile(10) OVER (ORDER BY id) - 1)::INT AS fold FROM films_train

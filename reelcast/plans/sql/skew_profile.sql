SELECT column_name, transform, n, n_outside, skewness FROM skews

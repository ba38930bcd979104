SELECT id, exp(0.8 * a + 0.1 * b + 0.1 * c) - 1 AS revenue_log_blend,
       0.8 * (exp(a) - 1) + 0.1 * (exp(b) - 1) + 0.1 * (exp(c) - 1) AS revenue_plain_blend
FROM scores WHERE split = 'test'

-- uses: event_recency
SELECT *, pow(0.5, recency / 20) AS recency_coef FROM event_recency

-- uses: als_predict, interaction_matrix
SELECT count(*) AS scored_pairs, (SELECT count(*) FROM interaction_matrix) - count(*) AS dropped_pairs,
       sqrt(avg((prediction - interaction) ** 2)) AS rmse, avg(abs(prediction - interaction)) AS mae
FROM als_predict

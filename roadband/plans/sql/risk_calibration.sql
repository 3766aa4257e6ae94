-- uses: outcomes
SELECT least(floor(10 * risk_value), 9)::INT AS bin_no, count(*) AS accidents, avg(risk_value) AS mean_risk_value,
       avg(outcome) AS observed_rate, avg((risk_value - outcome) ** 2) AS brier_score
FROM outcomes GROUP BY 1

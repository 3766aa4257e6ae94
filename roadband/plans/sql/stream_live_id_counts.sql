-- uses: latest_scored_messages
SELECT predicted_risk, count(*) AS accidents, count(*) / sum(count(*)) OVER () AS share FROM latest_scored_messages
GROUP BY 1

-- uses: message_places AS places, scores
SELECT messages.*, p, coalesce(p[1], 0) AS risk_value, {band(p[1])} AS predicted_risk
FROM messages LEFT JOIN scores USING (latitude, longitude)

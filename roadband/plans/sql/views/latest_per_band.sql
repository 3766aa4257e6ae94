-- uses: scored_messages
SELECT * FROM scored_messages WHERE storable
QUALIFY row_number() OVER (PARTITION BY predicted_risk, accident_id ORDER BY seq DESC) = 1

-- uses: history
WITH RECURSIVE dense AS (
    SELECT floor(32 * start_lat)::INT AS cell_y, floor(32 * start_lng)::INT AS cell_x, count(*) AS reports
    FROM history WHERE located GROUP BY 1, 2 QUALIFY reports >= 2 AND reports * 20000 >= sum(reports) OVER ()
), reached AS (
    SELECT cell_y AS from_y, cell_x AS from_x, cell_y, cell_x, reports FROM dense
    UNION
    SELECT from_y, from_x, d.*
    FROM reached r CROSS JOIN generate_series(-1, 1) AS y(dy) CROSS JOIN generate_series(-1, 1) AS x(dx)
    JOIN dense d ON d.cell_y = r.cell_y + dy AND d.cell_x = r.cell_x + dx
)
SELECT d.*, min(r.cell_y) AS region_y, first(r.cell_x ORDER BY r.cell_y, r.cell_x) AS region_x,
       count(*) AS region_cells,
       sum(r.reports)::BIGINT AS region_reports
FROM dense d JOIN reached r ON d.cell_y = from_y AND d.cell_x = from_x GROUP BY d.cell_y, d.cell_x, d.reports

-- uses: current_equipment_sensors, monthly_mine_production
-- Per mine and month: litres burned by the machines then there, tons mined, and litres per ton.
WITH assigned AS (
  SELECT * FROM equipment_assignments
  QUALIFY row_number() OVER (
    PARTITION BY assignment_id
    ORDER BY version DESC, ingested_at DESC, equipment_id DESC, mine_id DESC, assigned_from DESC) = 1
), instants AS (
  SELECT equipment_id, TRY_CAST(timestamp AS TIMESTAMP) AS moment,
         avg(fuel_consumption) FILTER (WHERE NOT isnan(fuel_consumption)) AS rate
  FROM current_equipment_sensors WHERE TRY_CAST(timestamp AS TIMESTAMP) IS NOT NULL GROUP BY 1, 2
), held AS (
  SELECT equipment_id, CAST(moment AS DATE) AS date, rate,
         (epoch_us(least(coalesce(lead(moment) OVER (PARTITION BY equipment_id ORDER BY moment), TIMESTAMP '9999-01-01'),
                         CAST(CAST(moment AS DATE) + 1 AS TIMESTAMP))) - epoch_us(moment)) / 3600000000.0 AS hours
  FROM instants
), days AS (
  SELECT equipment_id, date, sum(rate * hours) AS litres FROM held GROUP BY 1, 2
), placed AS (
  SELECT d.date, d.litres,
         (SELECT a.mine_id FROM assigned a
          WHERE a.equipment_id = d.equipment_id AND a.assigned_from <= d.date
          ORDER BY a.assigned_from DESC, a.assignment_id DESC LIMIT 1) AS mine_id
  FROM days d
), burned AS (
  SELECT mine_id, CAST(year(date) * 100 + month(date) AS INTEGER) AS month, sum(litres) AS litres
  FROM placed WHERE mine_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(b.mine_id, p.mine_id) AS mine_id, coalesce(b.month, p.month) AS month, b.litres, p.total_tons,
       b.litres / nullif(p.total_tons, 0) AS litres_per_ton
FROM burned b FULL JOIN monthly_mine_production p ON p.mine_id = b.mine_id AND p.month = b.month

"""DuckDB building blocks shared by the reference statements of the jobs.

They restate the line rules of the GPS parser in SQL: trailing CR removed,
split on commas, fields trimmed of spaces, the first failing rule as reason.
"""

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _time_ok(f: str) -> str:
    return (f"coalesce(regexp_full_match({f}, '[0-9]{{14}}') "
            f"AND try_strptime({f}, '%Y%m%d%H%M%S') IS NOT NULL, false)")


def _rel(f: str) -> str:
    return (f"CASE WHEN {_time_ok(f)} THEN date_diff('second', TIMESTAMP '2025-03-01 00:00:00', "
            f"try_strptime({f}, '%Y%m%d%H%M%S')) END")


def _flag_ok(f: str, top: int) -> str:
    return f"coalesce(regexp_full_match({f}, '[0-9]+') AND try_cast({f} AS INT) BETWEEN 0 AND {top}, false)"


_NUM_OK = " AND ".join(
    f"coalesce(regexp_full_match({f}, '{_DEC}'), false)" for f in ("f_lon", "f_lat", "f_speed", "f_angle")
)

# CTEs: gl_fields (split lines), gl_classified (reason + typed values),
# gl_samples (valid lines with cell), gl_clean (one row per taxi, t, lon, lat).
GPS_CTES = f"""
gl_parts AS (
  SELECT line_id, file, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS parts
  FROM gps_lines
),
gl_fields AS (
  SELECT line_id, file, line, len(parts) AS n_fields,
    trim(parts[1], ' ') AS f_time, trim(parts[2], ' ') AS f_id, trim(parts[3], ' ') AS f_lon,
    trim(parts[4], ' ') AS f_lat, trim(parts[5], ' ') AS f_speed, trim(parts[6], ' ') AS f_angle,
    trim(parts[7], ' ') AS f_a1, trim(parts[8], ' ') AS f_a2, trim(parts[9], ' ') AS f_a3,
    trim(parts[10], ' ') AS f_end
  FROM gl_parts
),
gl_classified AS (
  SELECT f.*, m.dense_id AS taxi_id,
    CASE WHEN f.line IS NULL THEN 'null'
         WHEN f.n_fields <> 10 THEN 'arity'
         WHEN NOT ({_time_ok('f_time')} AND {_time_ok('f_end')}) THEN 'time'
         WHEN m.dense_id IS NULL THEN 'id'
         WHEN NOT ({_NUM_OK}) THEN 'number'
         WHEN NOT ({_flag_ok('f_a1', 3)} AND {_flag_ok('f_a2', 1)} AND {_flag_ok('f_a3', 1)}) THEN 'flag'
    END AS reason,
    (f.line IS NOT NULL AND f.n_fields = 10 AND {_time_ok('f_time')} AND {_time_ok('f_end')}
     AND {_NUM_OK} AND {_flag_ok('f_a1', 3)} AND {_flag_ok('f_a2', 1)} AND {_flag_ok('f_a3', 1)}) AS rest_ok
  FROM gl_fields f LEFT JOIN taxi_map m ON m.raw_id = f.f_id
),
gl_typed AS (
  SELECT line_id, file, taxi_id, {_rel('f_time')} AS t, {_rel('f_end')} AS end_t,
    CAST(f_lon AS DOUBLE) AS lon, CAST(f_lat AS DOUBLE) AS lat,
    CAST(trunc(CAST(f_speed AS DOUBLE)) AS INT) AS speed,
    CAST(trunc(CAST(f_angle AS DOUBLE)) AS INT) AS angle,
    CAST(f_a1 AS INT) AS a1, CAST(f_a2 AS INT) AS a2, CAST(f_a3 AS INT) AS a3
  FROM gl_classified WHERE reason IS NULL
),
gl_samples AS (
  SELECT s.line_id, s.file, s.taxi_id, s.t, s.end_t, s.lon, s.lat, s.speed, s.angle, s.a1, s.a2, s.a3,
    coalesce(c.cell_id, -1) AS cell_id
  FROM gl_typed s LEFT JOIN space_cells c
    ON c.x1 <= s.lon AND s.lon < c.x2 AND c.y1 <= s.lat AND s.lat < c.y2
),
gl_clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY taxi_id, t, lon, lat ORDER BY line_id) AS rn
    FROM gl_samples) WHERE rn = 1
)"""

SAMPLE_COLS = "line_id, taxi_id, t, end_t, lon, lat, speed, angle, a1, a2, a3, cell_id"

# Record text of a sample (taxi_id, lon, lat with 6 decimals, speed .. end_t).
REC_SQL = ("concat_ws(',', taxi_id, printf('%.6f', lon), printf('%.6f', lat), speed, angle, "
           "a1, a2, a3, end_t)")

# Located samples with block membership and trajectory position.
BLOCK_CTES = GPS_CTES + """,
bl_samples AS (
  SELECT *, CAST(((taxi_id % 3) + 3) % 3 AS INT) AS car_hash FROM gl_clean WHERE cell_id <> -1
),
bl_chunked AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY cell_id, car_hash ORDER BY t, line_id) - 1) // 20000 AS INT) AS chunk
  FROM bl_samples
),
bl_traj AS (
  SELECT cell_id, car_hash, chunk, taxi_id, count(*) AS n, min(t) AS t_min, max(t) AS t_max
  FROM bl_chunked GROUP BY ALL
),
bl_manifest AS (
  SELECT cell_id, car_hash, chunk, min(t_min) AS begin_t, max(t_max) AS end_t,
    CAST(sum(n) AS BIGINT) AS n_samples, count(*) AS n_taxis,
    CAST(52 + sum(102 + 16 * (n - 1) + (n - 1) // 4 + 2 * ((n - 1) // 8)) AS BIGINT) AS bytes
  FROM bl_traj GROUP BY ALL
),
win_valid AS (
  SELECT * FROM query_windows
  WHERE NOT (isnan(x1) OR isnan(y1) OR isnan(x2) OR isnan(y2)) AND x1 < x2 AND y1 < y2
    AND t1 IS NOT NULL AND t2 IS NOT NULL AND t1 <= t2
),
win_cells AS (
  SELECT w.window_id, w.x1, w.y1, w.x2, w.y2, w.t1, w.t2, c.cell_id
  FROM win_valid w JOIN space_cells c
    ON c.x1 < w.x2 AND w.x1 < c.x2 AND c.y1 < w.y2 AND w.y1 < c.y2
)"""

TRAJ_CTES = GPS_CTES + """,
tr_samples AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cell_id, taxi_id ORDER BY t, line_id) - 1 AS INT) AS idx
  FROM gl_clean WHERE cell_id <> -1
)"""

"""DuckDB reference SQL for the final output tables of the streaming jobs in ``live``."""

from hearthline.columns import LINE_CHANNELS, QUENCH_TEMPS
from hearthline.queries.inputs_sql import (
    MODEL_CTES,
    USABLE_READINGS_CTES,
    unpivot_sql,
    build_prediction_ctes,
    parse_timestamp_sql,
)
from hearthline.queries.intake_sql import EXPORT_CTES
from hearthline.queries.models_sql import build_archive_error_ctes
from hearthline.queries.production_sql import LOT_TABLE_CTES, PROFILE_CTES

EXPORT_AUDIT_LOG = f"""WITH {EXPORT_CTES},
loaded AS (SELECT file_id FROM exported_readings UNION ALL SELECT file_id FROM exported_inspections)
SELECT *, n_lines - n_loaded AS n_rejected FROM (
    SELECT file_id, kind, status,
        (SELECT count(*) FROM data_lines WHERE data_lines.file_id = checked.file_id) AS n_lines,
        (SELECT count(*) FROM loaded WHERE loaded.file_id = checked.file_id) AS n_loaded
    FROM checked
)"""

HOURLY_EXCEEDANCE = f"""WITH {USABLE_READINGS_CTES}
SELECT date_trunc('hour', ts) AS hour_start, channel, count(*) AS n_readings,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    avg((value > 850)::INT) AS gt850_ratio
FROM {unpivot_sql("usable", QUENCH_TEMPS, "channel")} GROUP BY ALL"""

RUN_SCORES = f"""WITH RECURSIVE {PROFILE_CTES}, {MODEL_CTES},
cells AS (SELECT run_id AS item, feature, value FROM {unpivot_sql("profiles", LINE_CHANNELS.features)}),
{build_prediction_ctes()}
SELECT run_id, n_readings, predicted_defect_rate, predicted_defect_rate > (
    SELECT quantile_cont(defect_rate, 0.75) FROM lot_archive WHERE split_name = 'train'
) AS at_risk
FROM profiles JOIN predicted ON item = run_id"""

LIVE_DEFECT_RATES = f"""WITH {LOT_TABLE_CTES}
SELECT lot_no, n_inspections, defect_qty, total_qty, defect_rate, last_seen
FROM built_lots
JOIN (SELECT lot_no, count(*) AS n_inspections FROM pairs GROUP BY ALL) USING (lot_no)"""

MONTHLY_ERRORS = f"""{build_archive_error_ctes()}
SELECT coalesce(strftime({parse_timestamp_sql("work_date")}, '%Y-%m'), 'unknown') AS work_month,
    count(*) AS n_rows, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL"""

"""Reference SQL (DuckDB dialect) stating what each exactly-defined report returns.

Each constant is a complete query over the stored tables registered as views
under their names (``bars``, ``listings``, ``downloads``, ``index_bars_wide``,
``single_bars``). They are written for clarity, not speed: the exponential
averages, for instance, fold the whole history of every row with
``list_reduce``, which is quadratic per ticker. The tests compare each report
with its SQL on small tables. Reports whose result depends on a fitted model
or a random draw have no entry.
"""

from __future__ import annotations

import datetime as dt

from tickframe.operators.evaluation import threshold_grid_values
from tickframe.plans.inputs import AS_OF, LOOKBACK_DAYS

_FEATURE_START = (AS_OF - dt.timedelta(days=LOOKBACK_DAYS)).isoformat()
_AS_OF = AS_OF.isoformat()
_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
# Columns of the wide index file, one per index symbol.
_INDEX_COLUMNS = ["zqx", "xen", "xma", "xin", "xut", "xhc", "xfn", "xtk"]
_INDICATORS = [
    "ret_1d", "ret_2d", "ret_3d", "ret_4d", "ret_5d", "ret_20d", "ret_60d", "ret_120d",
    "vol_10d", "vol_20d", "vol_60d", "macd", "macd_signal", "rsi_14",
]
_INPUTS = [c for c in _INDICATORS if c != "ret_1d"]
_FEATURE_COLS = ", ".join(["date", "ticker", "adj_close", *_INDICATORS])


def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


CLEAN_BARS_CTE = f"""clean_bars AS (
  SELECT date, ticker, {", ".join(_nan_null(c) for c in _FIELDS)}, download_id, fetched_at
  FROM bars
)"""

DECIDED_CTE = """decided AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, ticker ORDER BY fetched_at DESC, download_id DESC) AS rn
    FROM clean_bars
  ) WHERE rn = 1
)"""

ALL_PRICES_CTE = """prices AS (
  SELECT date, ticker, adj_close FROM decided WHERE adj_close IS NOT NULL
)"""

MEMBERS_CTE = """members AS (
  SELECT DISTINCT replace(upper(trim(symbol)), '.', '-') AS ticker FROM listings WHERE date_removed IS NULL
)"""

MEMBER_PRICES_CTE = f"""prices AS (
  SELECT date, ticker, adj_close FROM decided
  WHERE adj_close IS NOT NULL AND ticker IN (SELECT ticker FROM members)
    AND date >= DATE '{_FEATURE_START}' AND date < DATE '{_AS_OF}'
)"""


def _ema(expr: str, span: int) -> str:
    a = 2.0 / (span + 1)
    return (
        f"list_reduce(list({expr}) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"lambda acc, x: (1 - {_d(a)}) * acc + {_d(a)} * x)"
    )


def _ret(h: int) -> str:
    base = f"lag(adj_close, {h}) OVER w"
    return f"CASE WHEN {base} = 0 THEN NULL ELSE adj_close / {base} - 1 END AS ret_{h}d"


def _full(agg: str, x: str, n: int) -> str:
    frame = f"(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({x}) OVER {frame} = {n} THEN {agg}({x}) OVER {frame} END"


INDICATOR_CTES = f"""step_returns AS (
  SELECT date, ticker, adj_close,
         {", ".join(_ret(h) for h in (1, 2, 3, 4, 5, 20, 60, 120))},
         adj_close - lag(adj_close) OVER w AS change,
         {_ema("adj_close", 12)} AS ema_12,
         {_ema("adj_close", 26)} AS ema_26
  FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
step_parts AS (
  SELECT *,
         CASE WHEN change IS NULL THEN NULL ELSE greatest(change, 0) END AS gain,
         CASE WHEN change IS NULL THEN NULL ELSE greatest(-change, 0) END AS loss,
         ema_12 - ema_26 AS macd
  FROM step_returns
),
step_windows AS (
  SELECT *,
         {_full("stddev_samp", "ret_1d", 10)} AS vol_10d,
         {_full("stddev_samp", "ret_1d", 20)} AS vol_20d,
         {_full("stddev_samp", "ret_1d", 60)} AS vol_60d,
         {_full("avg", "gain", 14)} AS avg_gain,
         {_full("avg", "loss", 14)} AS avg_loss,
         {_ema("macd", 9)} AS macd_signal
  FROM step_parts
),
features AS (
  SELECT date, ticker, adj_close, ret_1d, ret_2d, ret_3d, ret_4d, ret_5d, ret_20d, ret_60d, ret_120d,
         vol_10d, vol_20d, vol_60d, macd, macd_signal,
         CASE WHEN avg_gain + avg_loss = 0 THEN NULL ELSE 100 * avg_gain / (avg_gain + avg_loss) END AS rsi_14
  FROM step_windows
)"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ["adj_close", *_INDICATORS])

LABELLED_CTE = f"""labelled AS (
  SELECT *, CAST(CASE WHEN ret_1d > {_d(0.015)} THEN 2 WHEN ret_1d < {_d(-0.015)} THEN 0 ELSE 1 END AS INTEGER) AS label
  FROM features WHERE {_COMPLETE}
)"""

SPLIT_CTE = f"""positioned AS (
  SELECT *, row_number() OVER (ORDER BY date, ticker) AS position, count(*) OVER () AS n FROM labelled
),
split_rows AS (
  SELECT *, CASE WHEN position <= floor(n * {_d(0.8)}) THEN 'train' ELSE 'test' END AS split FROM positioned
)"""

SCORES_CTE = f"""scores AS (
  SELECT date, ticker, label,
         exp(-z - abs(z)) / s AS p_down, exp(-abs(z)) / s AS p_neutral, exp(z - abs(z)) / s AS p_up,
         CAST(CASE WHEN z > 0 THEN 2 WHEN z < 0 THEN 0 ELSE 1 END AS INTEGER) AS prediction
  FROM (
    SELECT *, exp(-z - abs(z)) + exp(-abs(z)) + exp(z - abs(z)) AS s
    FROM (SELECT date, ticker, label, {_d(50.0)} * ret_5d AS z FROM split_rows WHERE split = 'test')
  )
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


ALL_FEATURES = _with(CLEAN_BARS_CTE, DECIDED_CTE, ALL_PRICES_CTE, INDICATOR_CTES)
MEMBER_FEATURES = _with(CLEAN_BARS_CTE, DECIDED_CTE, MEMBERS_CTE, MEMBER_PRICES_CTE, INDICATOR_CTES)
MEMBER_LABELLED = _with(CLEAN_BARS_CTE, DECIDED_CTE, MEMBERS_CTE, MEMBER_PRICES_CTE, INDICATOR_CTES, LABELLED_CTE)
MEMBER_SPLIT = _with(CLEAN_BARS_CTE, DECIDED_CTE, MEMBERS_CTE, MEMBER_PRICES_CTE, INDICATOR_CTES, LABELLED_CTE, SPLIT_CTE)
STAND_IN = _with(
    CLEAN_BARS_CTE, DECIDED_CTE, MEMBERS_CTE, MEMBER_PRICES_CTE, INDICATOR_CTES, LABELLED_CTE, SPLIT_CTE, SCORES_CTE
)

LATEST_BAR_PRICES_SQL = _with(CLEAN_BARS_CTE, DECIDED_CTE, ALL_PRICES_CTE) + "SELECT date, ticker, adj_close FROM prices"

PRICE_HISTORY_SQL = (
    _with(CLEAN_BARS_CTE, DECIDED_CTE, MEMBERS_CTE, MEMBER_PRICES_CTE) + "SELECT date, ticker, adj_close FROM prices"
)

VALID_PRICES_SQL = _with(CLEAN_BARS_CTE) + "SELECT date, ticker, adj_close FROM clean_bars WHERE adj_close IS NOT NULL"

LOOKBACK_FILTER_SQL = (
    "SELECT * FROM bars WHERE date >= DATE '2024-06-28' - INTERVAL 735 DAY AND date < DATE '2024-06-28'"
)

NORMALIZE_SYMBOLS_SQL = "SELECT listing_id, symbol, replace(upper(trim(symbol)), '.', '-') AS ticker FROM listings"

UNIVERSE_FILTER_SQL = _with(MEMBERS_CTE) + (
    "SELECT * FROM bars WHERE ticker IN (SELECT ticker FROM members)"
)

INDEX_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT date, '^{c.upper()}' AS ticker, "
    + ", ".join(f"CAST({c}.{f} AS DOUBLE) AS {f}" for f in _FIELDS)
    + " FROM index_bars_wide"
    for c in _INDEX_COLUMNS
)

DROP_EMPTY_ROWS_SQL = (
    f"SELECT * FROM ({INDEX_LONG_SQL}) WHERE NOT ("
    + " AND ".join(f"{f} IS NULL" for f in _FIELDS)
    + ")"
)

SINGLE_SERIES_PRICES_SQL = (
    "SELECT date, 'SINGLE' AS ticker, close AS adj_close FROM "
    f"(SELECT date, {_nan_null('close')} FROM single_bars) WHERE close IS NOT NULL"
)

UNION_BATCHES_SQL = (
    "SELECT 'bars' AS source, date, ticker, open, high, low, close, adj_close, volume, download_id, fetched_at FROM bars\n"
    "UNION ALL\n"
    "SELECT 'single', date, 'SINGLE', o, h, l, c, c, v, NULL, NULL FROM ("
    f"SELECT date, {_nan_null('open').replace(' AS open', ' AS o')}, {_nan_null('high').replace(' AS high', ' AS h')}, "
    f"{_nan_null('low').replace(' AS low', ' AS l')}, {_nan_null('close').replace(' AS close', ' AS c')}, "
    f"{_nan_null('volume').replace(' AS volume', ' AS v')} FROM single_bars)\n"
    "UNION ALL\n"
    f"SELECT 'index', date, ticker, open, high, low, close, adj_close, volume, NULL, NULL FROM ({INDEX_LONG_SQL})"
)

ENGINEER_FEATURES_SQL = ALL_FEATURES + f"SELECT {_FEATURE_COLS} FROM features"
SIMPLE_RETURNS_SQL = ALL_FEATURES + (
    "SELECT date, ticker, ret_1d, ret_2d, ret_3d, ret_4d, ret_5d, ret_20d, ret_60d, ret_120d FROM features"
)
PRICE_CHANGE_SQL = ALL_FEATURES + "SELECT date, ticker, change FROM step_parts"
GAIN_LOSS_SQL = ALL_FEATURES + "SELECT date, ticker, gain, loss FROM step_parts"
ROLLING_STATS_SQL = _with(CLEAN_BARS_CTE, DECIDED_CTE, ALL_PRICES_CTE) + (
    f"SELECT date, ticker, {_full('avg', 'adj_close', 20)} AS mean_20, {_full('stddev_samp', 'adj_close', 20)} AS std_20 "
    "FROM prices"
)
ROLLING_VOLATILITY_SQL = ALL_FEATURES + "SELECT date, ticker, vol_10d, vol_20d, vol_60d FROM features"
EMA_SQL = ALL_FEATURES + "SELECT date, ticker, ema_26 FROM step_returns"
MACD_SQL = ALL_FEATURES + "SELECT date, ticker, macd, macd_signal FROM features"
RSI_SQL = ALL_FEATURES + "SELECT date, ticker, rsi_14 FROM features"

INDEX_RETURNS_SQL = f"""WITH prices AS (
  SELECT date, ticker, adj_close FROM ({INDEX_LONG_SQL}) WHERE adj_close IS NOT NULL
),
r AS (
  SELECT date, ticker, adj_close, {_ret(1)}, {_ret(20)} FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, adj_close, ret_1d, ret_20d, {_full('stddev_samp', 'ret_1d', 20)} AS vol_20d FROM r"""

MEMBER_FEATURES_SQL = MEMBER_FEATURES + f"SELECT {_FEATURE_COLS} FROM features"

LATEST_INDICATOR_SNAPSHOT_SQL = MEMBER_FEATURES + (
    f"SELECT {_FEATURE_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS r FROM features) "
    "WHERE r = 1"
)

MACD_CROSSOVERS_SQL = MEMBER_FEATURES + """SELECT date, ticker, direction, macd, macd_signal FROM (
  SELECT *, CASE WHEN prev_g <= 0 AND g > 0 THEN 'bullish' WHEN prev_g >= 0 AND g < 0 THEN 'bearish' END AS direction
  FROM (SELECT *, macd - macd_signal AS g, lag(macd - macd_signal) OVER (PARTITION BY ticker ORDER BY date) AS prev_g FROM features)
) WHERE direction IS NOT NULL"""

RSI_BREADTH_DAILY_SQL = MEMBER_FEATURES + (
    "SELECT date, count(rsi_14) AS tickers, count(*) FILTER (WHERE rsi_14 > 70) AS overbought, "
    "count(*) FILTER (WHERE rsi_14 < 30) AS oversold FROM features GROUP BY date"
)

LABEL_MIX_BY_SECTOR_SQL = MEMBER_LABELLED + """, sectors AS (
  SELECT ticker, coalesce(trim(sector), 'unknown') AS sector FROM (
    SELECT replace(upper(trim(symbol)), '.', '-') AS ticker, sector,
           row_number() OVER (PARTITION BY replace(upper(trim(symbol)), '.', '-') ORDER BY listing_id) AS r
    FROM listings WHERE date_removed IS NULL
  ) WHERE r = 1
),
counts AS (
  SELECT sector, label, count(*) AS rows FROM labelled JOIN sectors USING (ticker) GROUP BY sector, label
)
SELECT sector, label, rows, rows / sum(rows) OVER (PARTITION BY sector) AS share FROM counts"""

COMPLETE_CASES_SQL = MEMBER_LABELLED + f"SELECT {_FEATURE_COLS} FROM labelled"
MOVEMENT_LABEL_SQL = MEMBER_LABELLED + "SELECT date, ticker, ret_1d, label FROM labelled"
NEXT_DAY_LABEL_SQL = MEMBER_FEATURES + f"""SELECT date, ticker, next_ret,
  CAST(CASE WHEN next_ret > {_d(0.015)} THEN 2 WHEN next_ret < {_d(-0.015)} THEN 0 ELSE 1 END AS INTEGER) AS label
FROM (SELECT *, lead(ret_1d) OVER (PARTITION BY ticker ORDER BY date) AS next_ret FROM features)
WHERE {_COMPLETE} AND next_ret IS NOT NULL"""
BINARY_UP_LABEL_SQL = MEMBER_LABELLED + "SELECT date, ticker, label, CAST(label = 2 AS INTEGER) AS up FROM labelled"
ASSEMBLE_FEATURES_SQL = MEMBER_LABELLED + f"SELECT date, ticker, [{', '.join(_INPUTS)}] AS features, label FROM labelled"
CHRONOLOGICAL_ORDER_SQL = MEMBER_SPLIT + "SELECT date, ticker, position FROM positioned"
CHRONOLOGICAL_SPLIT_SQL = MEMBER_SPLIT + "SELECT date, ticker, split FROM split_rows"
PREVIEW_SQL = MEMBER_LABELLED + "SELECT date, ticker, adj_close, ret_1d, label FROM labelled ORDER BY date, ticker LIMIT 5"
CLASS_DISTRIBUTION_SQL = MEMBER_LABELLED + """SELECT c.label, c.name, coalesce(k.rows, 0) AS rows,
  coalesce(k.rows, 0) / (SELECT count(*) FROM labelled) AS share
FROM (VALUES (0, 'down'), (1, 'neutral'), (2, 'up')) c(label, name)
LEFT JOIN (SELECT label, count(*) AS rows FROM labelled GROUP BY label) k USING (label)"""
DATASET_OVERVIEW_SQL = MEMBER_LABELLED + f"""SELECT count(*) AS rows, 13 AS features,
  CAST(floor(count(*) * {_d(0.8)}) AS BIGINT) AS train_rows,
  count(*) - CAST(floor(count(*) * {_d(0.8)}) AS BIGINT) AS test_rows,
  count(DISTINCT date) AS trading_days, count(DISTINCT ticker) AS tickers
FROM labelled"""
BALANCED_CLASS_WEIGHTS_SQL = MEMBER_SPLIT + """SELECT label, rows, CAST(sum(rows) OVER () AS DOUBLE) / (CAST(3 AS DOUBLE) * rows) AS weight
FROM (SELECT label, count(*) AS rows FROM split_rows WHERE split = 'train' GROUP BY label)"""
CLASS_NAMES_SQL = MEMBER_LABELLED + (
    "SELECT date, ticker, label, CASE label WHEN 0 THEN 'down' WHEN 1 THEN 'neutral' ELSE 'up' END AS name FROM labelled"
)


def _z(c: str) -> str:
    return (
        f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () "
        "ELSE CAST(0 AS DOUBLE) END"
    )


STANDARDIZE_SQL = MEMBER_LABELLED + f"SELECT date, ticker, [{', '.join(_z(c) for c in _INPUTS)}] AS z, label FROM labelled"

STAND_IN_SCORES_SQL = STAND_IN + "SELECT date, ticker, label, p_down, p_neutral, p_up, prediction FROM scores"
CLASS_PROBABILITY_SQL = STAND_IN + "SELECT date, ticker, p_up AS probability FROM scores"
ONE_VS_REST_LABELS_SQL = STAND_IN + """SELECT date, ticker, class, CAST(label = class AS INTEGER) AS is_class, score FROM (
  SELECT date, ticker, label, 0 AS class, p_down AS score FROM scores
  UNION ALL SELECT date, ticker, label, 1, p_neutral FROM scores
  UNION ALL SELECT date, ticker, label, 2, p_up FROM scores
)"""
THRESHOLD_DECISION_SQL = STAND_IN + f"""SELECT date, ticker, label,
  CAST(CASE WHEN p_up > {_d(0.4)} THEN 2 WHEN p_down > {_d(0.4)} THEN 0 ELSE 1 END AS INTEGER) AS decision FROM scores"""
CONFUSION_MATRIX_SQL = STAND_IN + """SELECT t.c AS label, p.c AS prediction,
  (SELECT count(*) FROM scores s WHERE s.label = t.c AND s.prediction = p.c) AS rows
FROM (VALUES (0), (1), (2)) t(c), (VALUES (0), (1), (2)) p(c)"""

_CLASS_STATS = """per_class AS (
  SELECT c,
    count(*) FILTER (WHERE label = c AND pred = c) AS tp,
    count(*) FILTER (WHERE label <> c AND pred = c) AS fp,
    count(*) FILTER (WHERE label = c AND pred <> c) AS fn
  FROM decided_rows, (VALUES (0), (1), (2)) k(c) GROUP BY c
),
rates AS (
  SELECT c, tp, fp, fn, tp + fn AS support,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM per_class WHERE tp + fp + fn > 0
)"""

MACRO_METRICS_SQL = STAND_IN + (
    ", decided_rows AS (SELECT label, prediction AS pred FROM scores), "
    + _CLASS_STATS
    + """
SELECT (SELECT count(*) FILTER (WHERE label = pred) / count(*) FROM decided_rows) AS accuracy,
  avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1 FROM rates"""
)

BINARY_METRICS_SQL = STAND_IN + """SELECT
  count(*) FILTER (WHERE t = p) / count(*) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE p = 1) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE t = 1 AND p = 1) / count(*) FILTER (WHERE p = 1) END AS precision,
  CASE WHEN count(*) FILTER (WHERE t = 1) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE t = 1 AND p = 1) / count(*) FILTER (WHERE t = 1) END AS recall,
  CASE WHEN count(*) FILTER (WHERE t = 1) + count(*) FILTER (WHERE p = 1) = 0 THEN 0.0
       ELSE 2 * count(*) FILTER (WHERE t = 1 AND p = 1) / (count(*) FILTER (WHERE t = 1) + count(*) FILTER (WHERE p = 1)) END AS f1
FROM (SELECT CAST(label = 2 AS INTEGER) AS t, CAST(prediction = 2 AS INTEGER) AS p FROM scores)"""

CLASSIFICATION_REPORT_SQL = STAND_IN + (
    ", decided_rows AS (SELECT label, prediction AS pred FROM scores), "
    + _CLASS_STATS
    + """
SELECT row, precision, recall, f1, support FROM (
  SELECT c AS o, CASE c WHEN 0 THEN 'down' WHEN 1 THEN 'neutral' ELSE 'up' END AS row,
         precision, recall, f1, support FROM rates
  UNION ALL
  SELECT 10, 'accuracy', NULL, NULL, (SELECT count(*) FILTER (WHERE label = pred) / count(*) FROM decided_rows),
         (SELECT count(*) FROM decided_rows)
  UNION ALL
  SELECT 11, 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT count(*) FROM decided_rows) FROM rates
  UNION ALL
  SELECT 12, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
         sum(f1 * support) / sum(support), (SELECT count(*) FROM decided_rows) FROM rates
) ORDER BY o"""
)

_SCORE_GROUPS = """ovr AS (
  SELECT label, 0 AS class, p_down AS score FROM scores
  UNION ALL SELECT label, 1, p_neutral FROM scores
  UNION ALL SELECT label, 2, p_up FROM scores
),
groups AS (
  SELECT class, score, count(*) FILTER (WHERE label = class) AS pos, count(*) FILTER (WHERE label <> class) AS neg
  FROM ovr GROUP BY class, score
),
cum AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY class ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tps,
    sum(neg) OVER (PARTITION BY class ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fps,
    sum(pos) OVER (PARTITION BY class) AS P, sum(neg) OVER (PARTITION BY class) AS N,
    row_number() OVER (PARTITION BY class ORDER BY score DESC) AS r,
    lead(pos) OVER (PARTITION BY class ORDER BY score DESC) AS next_pos,
    lead(neg) OVER (PARTITION BY class ORDER BY score DESC) AS next_neg
  FROM groups
)"""

ROC_CURVE_SQL = STAND_IN + ", " + _SCORE_GROUPS + """
SELECT class, 'inf'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr FROM cum WHERE r = 1 AND P > 0 AND N > 0
UNION ALL
SELECT class, score, fps / N, tps / P FROM cum
WHERE P > 0 AND N > 0 AND (r = 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg)"""

ROC_AUC_SQL = STAND_IN + ", " + _SCORE_GROUPS + """,
per_class AS (
  SELECT class, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tps - pos / CAST(2 AS DOUBLE))) / (max(P) * max(N)) END AS auc
  FROM cum GROUP BY class
)
SELECT row, auc FROM (
  SELECT k.class AS o, CASE k.class WHEN 0 THEN 'down' WHEN 1 THEN 'neutral' ELSE 'up' END AS row, p.auc
  FROM (VALUES (0), (1), (2)) k(class) LEFT JOIN per_class p USING (class)
  UNION ALL SELECT 9, 'macro', avg(auc) FROM per_class
) ORDER BY o"""

_GRID = ", ".join(f"({i}, {_d(t)})" for i, t in enumerate(threshold_grid_values()))

THRESHOLD_GRID_CTES = f""", grid AS (SELECT * FROM (VALUES {_GRID}) g(i, t)),
pairs AS (SELECT u.t AS up_t, d.t AS down_t FROM grid u, grid d),
decided_pairs AS (
  SELECT up_t, down_t, label,
    CASE WHEN p_up > up_t THEN 2 WHEN p_down > down_t THEN 0 ELSE 1 END AS pred
  FROM scores, pairs
),
pair_class AS (
  SELECT up_t, down_t, c,
    count(*) FILTER (WHERE label = c AND pred = c) AS tp,
    count(*) FILTER (WHERE label <> c AND pred = c) AS fp,
    count(*) FILTER (WHERE label = c AND pred <> c) AS fn
  FROM decided_pairs, (VALUES (0), (1), (2)) k(c) GROUP BY up_t, down_t, c
),
grid_f1 AS (
  SELECT up_t, down_t,
    coalesce(avg(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END)
             FILTER (WHERE tp + fp + fn > 0), 0.0) AS f1
  FROM pair_class GROUP BY up_t, down_t
)"""

THRESHOLD_GRID_SQL = STAND_IN + THRESHOLD_GRID_CTES + "\nSELECT up_t, down_t, f1 FROM grid_f1"

BEST_THRESHOLDS_SQL = STAND_IN + THRESHOLD_GRID_CTES + f"""
SELECT CASE WHEN f1 <= 0 THEN {_d(0.4)} ELSE up_t END AS up_t,
       CASE WHEN f1 <= 0 THEN {_d(0.4)} ELSE down_t END AS down_t,
       CASE WHEN f1 <= 0 THEN 0.0 ELSE f1 END AS f1
FROM (SELECT * FROM grid_f1 ORDER BY f1 DESC, up_t, down_t LIMIT 1)"""

PRICE_REVISION_AUDIT_SQL = _with(CLEAN_BARS_CTE) + """SELECT date, ticker, versions, first_adj, last_adj,
  CASE WHEN first_adj = 0 THEN NULL ELSE last_adj / first_adj END AS ratio
FROM (
  SELECT date, ticker, count(DISTINCT adj_close) AS versions,
    first(adj_close ORDER BY fetched_at, download_id) AS first_adj,
    first(adj_close ORDER BY fetched_at DESC, download_id DESC) AS last_adj
  FROM clean_bars WHERE adj_close IS NOT NULL GROUP BY date, ticker
) WHERE versions >= 2"""

TICKER_HISTORY_COVERAGE_SQL = _with(CLEAN_BARS_CTE, DECIDED_CTE, ALL_PRICES_CTE) + """SELECT r.ticker, p.first_date, p.last_date,
  coalesce(p.priced_rows, 0) AS priced_rows, greatest(coalesce(p.priced_rows, 0) - 120, 0) AS after_warmup,
  r.raw_rows, r.all_null_rows
FROM (
  SELECT ticker, count(*) AS raw_rows,
    count(*) FILTER (WHERE coalesce(open, high, low, close, adj_close, volume) IS NULL) AS all_null_rows
  FROM clean_bars GROUP BY ticker
) r LEFT JOIN (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS priced_rows FROM prices GROUP BY ticker
) p USING (ticker)"""

DOWNLOAD_BATCH_SUMMARY_SQL = """WITH per AS (
  SELECT download_id, count(*) AS bar_rows, count(DISTINCT (date, ticker)) AS distinct_pairs,
         count(DISTINCT ticker) AS tickers_delivered, list(DISTINCT ticker) AS delivered
  FROM bars GROUP BY download_id
)
SELECT d.download_id, d.status, coalesce(p.bar_rows, 0) AS bar_rows, coalesce(p.distinct_pairs, 0) AS distinct_pairs,
  coalesce(p.tickers_delivered, 0) AS tickers_delivered,
  coalesce(p.bar_rows, 0) - coalesce(p.distinct_pairs, 0) AS repeated_rows,
  list_sort(list_distinct(list_filter(d.tickers, lambda x: NOT list_contains(coalesce(p.delivered, []), x)))) AS missing_tickers
FROM downloads d LEFT JOIN per p USING (download_id)"""

FAILED_DOWNLOAD_RETRIES_SQL = """WITH f AS (SELECT * FROM downloads WHERE status = 'failed'),
o AS (SELECT * FROM downloads WHERE status = 'ok'),
firsts AS (
  SELECT f.download_id, first(o.download_id ORDER BY o.requested_at, o.download_id) AS retry_id
  FROM f JOIN o ON o.requested_at > f.requested_at AND o.start_date <= f.start_date AND o.end_date >= f.end_date
    AND list_has_all(o.tickers, f.tickers)
  GROUP BY f.download_id
),
delivered AS (SELECT download_id AS retry_id, count(*) AS rows_delivered FROM bars GROUP BY download_id)
SELECT f.download_id, firsts.retry_id IS NOT NULL AS retried, firsts.retry_id,
  coalesce(delivered.rows_delivered, 0) AS rows_delivered
FROM f LEFT JOIN firsts USING (download_id) LEFT JOIN delivered USING (retry_id)"""

BAR_VALIDATION_QUARANTINE_SQL = _with(CLEAN_BARS_CTE) + """SELECT date, ticker, download_id, fetched_at, reasons FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0 OR volume < 0 THEN 'negative' END,
    CASE WHEN close IS NULL AND adj_close IS NULL THEN 'no_price' END,
    CASE WHEN close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND (close > high OR close < low) THEN 'outside_range' END,
    CASE WHEN close = 0 OR adj_close = 0 THEN 'zero_price' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM clean_bars
) WHERE len(reasons) > 0"""

PRICE_PANEL_UPSERT_SQL = _with(CLEAN_BARS_CTE, DECIDED_CTE) + (
    "SELECT date, ticker, open, high, low, close, adj_close, volume, download_id, fetched_at FROM decided"
)

STREAMING_PRICE_PANEL_SQL = _with(CLEAN_BARS_CTE, DECIDED_CTE) + (
    "SELECT date, ticker, adj_close, fetched_at, download_id FROM decided WHERE adj_close IS NOT NULL"
)

RETURN_POINTS_CTE = """points AS (
  SELECT row_number() OVER (ORDER BY date, ticker) AS id, label AS cluster,
         100 * ret_1d AS x1, 100 * ret_5d AS x2, 100 * vol_20d AS x3
  FROM labelled
)"""

DAVIES_BOULDIN_SQL = MEMBER_LABELLED + ", " + RETURN_POINTS_CTE + """,
cent AS (SELECT cluster, avg(x1) AS c1, avg(x2) AS c2, avg(x3) AS c3 FROM points GROUP BY cluster),
spread AS (
  SELECT p.cluster, avg(sqrt((x1 - c1) ^ 2 + (x2 - c2) ^ 2 + (x3 - c3) ^ 2)) AS s
  FROM points p JOIN cent USING (cluster) GROUP BY p.cluster
),
stats AS (SELECT * FROM cent JOIN spread USING (cluster)),
worst AS (
  SELECT a.cluster, max(CASE WHEN d = 0 THEN 0.0 ELSE (a.s + b.s) / d END) AS r
  FROM (SELECT a.*, b.cluster AS bc, sqrt((a.c1 - b.c1) ^ 2 + (a.c2 - b.c2) ^ 2 + (a.c3 - b.c3) ^ 2) AS d
        FROM stats a JOIN stats b ON a.cluster <> b.cluster) a
  JOIN stats b ON b.cluster = a.bc
  GROUP BY a.cluster
)
SELECT CASE WHEN (SELECT count(*) FROM stats) >= 2 THEN (SELECT avg(r) FROM worst) END AS davies_bouldin,
       CAST((SELECT count(*) FROM stats) AS INTEGER) AS clusters"""

CLUSTER_PROJECTION_SQL = MEMBER_LABELLED + """SELECT label, CAST(floor(100 * ret_1d / 0.5) AS BIGINT) AS cell_x,
  CAST(floor(100 * ret_5d / 0.5) AS BIGINT) AS cell_y, count(*) AS rows
FROM labelled GROUP BY ALL"""

INDEX_SILHOUETTE_SQL = f"""WITH long AS ({INDEX_LONG_SQL}),
points AS (
  SELECT row_number() OVER (ORDER BY date, ticker) AS id, ticker AS cluster,
         100 * (close / open - 1) AS x, 100 * (high - low) / close AS y
  FROM long
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND open <> 0 AND high <> 0 AND low <> 0 AND close <> 0
),
sums AS (
  SELECT a.id, a.cluster AS own, b.cluster, sum(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) AS s, count(*) AS n
  FROM points a JOIN points b ON TRUE GROUP BY a.id, a.cluster, b.cluster
),
per AS (
  SELECT id,
    max(CASE WHEN cluster = own THEN n END) AS own_n,
    max(CASE WHEN cluster = own THEN s END) / nullif(max(CASE WHEN cluster = own THEN n END) - 1, 0) AS a,
    min(CASE WHEN cluster <> own THEN s / n END) AS b
  FROM sums GROUP BY id
)
SELECT avg(CASE WHEN own_n <= 1 OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette,
       count(*) AS points
FROM per"""


def reference_sql() -> dict[str, str]:
    """Report name -> reference SQL, for the reports with an exactly defined result."""
    return {
        "engineer_features": ENGINEER_FEATURES_SQL,
        "simple_returns": SIMPLE_RETURNS_SQL,
        "price_change": PRICE_CHANGE_SQL,
        "gain_loss": GAIN_LOSS_SQL,
        "rolling_stats": ROLLING_STATS_SQL,
        "rolling_volatility": ROLLING_VOLATILITY_SQL,
        "ema": EMA_SQL,
        "macd": MACD_SQL,
        "rsi": RSI_SQL,
        "index_returns": INDEX_RETURNS_SQL,
        "streaming_feature_update": MEMBER_FEATURES_SQL,
        "complete_cases": COMPLETE_CASES_SQL,
        "movement_label": MOVEMENT_LABEL_SQL,
        "next_day_label": NEXT_DAY_LABEL_SQL,
        "binary_up_label": BINARY_UP_LABEL_SQL,
        "assemble_features": ASSEMBLE_FEATURES_SQL,
        "chronological_order": CHRONOLOGICAL_ORDER_SQL,
        "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
        "preview": PREVIEW_SQL,
        "class_distribution": CLASS_DISTRIBUTION_SQL,
        "dataset_overview": DATASET_OVERVIEW_SQL,
        "balanced_class_weights": BALANCED_CLASS_WEIGHTS_SQL,
        "class_names": CLASS_NAMES_SQL,
        "standardize": STANDARDIZE_SQL,
        "streaming_price_panel": STREAMING_PRICE_PANEL_SQL,
    }

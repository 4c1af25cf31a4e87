"""DuckDB statements that state what the batch jobs return.

They run over views named after the input tables (``invoice_lines``,
``campaigns``, ...) and serve as independent checks of the Spark jobs.
"""

# Cleaned sales: complete, positive lines that are not returns.  NaN prices
# are tested through their text form: DuckDB's parquet filter pushdown can
# miss NaN when isnan() is used directly.
SALES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CustomerID, Country,
       CAST(year(InvoiceDate) AS INTEGER) AS Year,
       CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(day(InvoiceDate) AS INTEGER) AS Day,
       CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS DayOfWeek,
       CAST(hour(InvoiceDate) AS INTEGER) AS Hour,
       CAST(Quantity AS DOUBLE) * UnitPrice AS TotalPrice,
       CAST(starts_with(InvoiceNo, 'C') AS INTEGER) AS IsReturn
FROM invoice_lines
WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL
  AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
  AND CustomerID IS NOT NULL AND Country IS NOT NULL AND lower(CAST(UnitPrice AS VARCHAR)) NOT IN ('nan', '-nan')
  AND Quantity > 0 AND UnitPrice > 0
"""

CLEAN_INVOICE_LINES_SQL = f"SELECT * FROM ({SALES_SQL}) WHERE IsReturn = 0"

SPLIT_RETURNS_SQL = f"SELECT * FROM ({SALES_SQL}) WHERE IsReturn = 1"

CLEANING_AUDIT_SQL = """
WITH flagged AS (
  SELECT *,
    (InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL
     AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
     AND CustomerID IS NOT NULL AND Country IS NOT NULL AND lower(CAST(UnitPrice AS VARCHAR)) NOT IN ('nan', '-nan')) AS complete
  FROM invoice_lines),
f2 AS (SELECT *, complete AND Quantity > 0 AND UnitPrice > 0 AS positive FROM flagged)
SELECT count(*) AS InputRows,
       count(*) FILTER (WHERE complete) AS Complete,
       count(*) FILTER (WHERE positive) AS Positive,
       count(*) FILTER (WHERE positive AND NOT starts_with(InvoiceNo, 'C')) AS SalesRows,
       count(*) FILTER (WHERE positive AND starts_with(InvoiceNo, 'C')) AS ReturnRows,
       count(DISTINCT CustomerID) FILTER (WHERE positive AND NOT starts_with(InvoiceNo, 'C')) AS Customers
FROM f2
"""

PROFILE_INVOICE_LINES_SQL = """
SELECT * FROM (VALUES
  (1, 'InvoiceNo', 'string', (SELECT count(*) FROM invoice_lines), (SELECT count(InvoiceNo) FROM invoice_lines)),
  (2, 'StockCode', 'string', (SELECT count(*) FROM invoice_lines), (SELECT count(StockCode) FROM invoice_lines)),
  (3, 'Description', 'string', (SELECT count(*) FROM invoice_lines), (SELECT count(Description) FROM invoice_lines)),
  (4, 'Quantity', 'bigint', (SELECT count(*) FROM invoice_lines), (SELECT count(Quantity) FROM invoice_lines)),
  (5, 'InvoiceDate', 'timestamp_ntz', (SELECT count(*) FROM invoice_lines), (SELECT count(InvoiceDate) FROM invoice_lines)),
  (6, 'UnitPrice', 'double', (SELECT count(*) FROM invoice_lines), (SELECT count(UnitPrice) FILTER (WHERE lower(CAST(UnitPrice AS VARCHAR)) NOT IN ('nan', '-nan')) FROM invoice_lines)),
  (7, 'CustomerID', 'bigint', (SELECT count(*) FROM invoice_lines), (SELECT count(CustomerID) FROM invoice_lines)),
  (8, 'Country', 'string', (SELECT count(*) FROM invoice_lines), (SELECT count(Country) FROM invoice_lines)),
  (9, 'LoadedAt', 'timestamp_ntz', (SELECT count(*) FROM invoice_lines), (SELECT count(LoadedAt) FROM invoice_lines))
) AS t(Position, ColumnName, DataType, "Rows", NonNull)
"""

SNAPSHOT_DATE_SQL = f"SELECT max(InvoiceDate) AS SnapshotDate FROM ({CLEAN_INVOICE_LINES_SQL})"

# Per-customer features over the cleaned sales.
CUSTOMER_FEATURES_SQL = f"""
WITH sales AS ({CLEAN_INVOICE_LINES_SQL}),
per AS (
  SELECT CustomerID, max(InvoiceDate) AS LastPurchase,
         count(DISTINCT InvoiceNo) AS Frequency, sum(TotalPrice) AS Monetary,
         CAST(sum(Quantity) AS BIGINT) AS TotalItems,
         count(DISTINCT StockCode) AS UniqueProducts
  FROM sales GROUP BY CustomerID)
SELECT CustomerID,
       date_sub('day', LastPurchase, (SELECT max(LastPurchase) FROM per)) AS Recency,
       Frequency, Monetary, TotalItems, UniqueProducts,
       Monetary / Frequency AS AvgPurchaseValue,
       CAST(TotalItems AS DOUBLE) / Frequency AS AvgItemsPerPurchase
FROM per
"""

OVERVIEW_KPIS_SQL = f"""
SELECT count(*) AS Customers, avg(Monetary) AS AvgMonetary, avg(Frequency) AS AvgFrequency
FROM ({CUSTOMER_FEATURES_SQL})
"""

QUANTILE_EDGES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
q AS (
  SELECT 'Recency' AS Metric, 1 AS o, quantile_cont(CAST(Recency AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS e FROM f
  UNION ALL
  SELECT 'Frequency', 2, quantile_cont(CAST(Frequency AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) FROM f
  UNION ALL
  SELECT 'Monetary', 3, quantile_cont(Monetary, [0, 0.25, 0.5, 0.75, 1]) FROM f)
SELECT Metric, e[1] AS Q0, e[2] AS Q25, e[3] AS Q50, e[4] AS Q75, e[5] AS Q100,
       len(list_distinct(e)) < 5 AS Fallback
FROM q
"""

# RFM scores: quartile bins, or the median rule where edges coincide.
RFM_SEGMENTS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
e AS ({QUANTILE_EDGES_SQL}),
r AS (SELECT * FROM e WHERE Metric = 'Recency'),
fq AS (SELECT * FROM e WHERE Metric = 'Frequency'),
m AS (SELECT * FROM e WHERE Metric = 'Monetary'),
s AS (
  SELECT f.CustomerID, f.Recency, f.Frequency, f.Monetary,
    CAST(CASE WHEN NOT r.Fallback THEN
           CASE WHEN f.Recency <= r.Q25 THEN 4 WHEN f.Recency <= r.Q50 THEN 3
                WHEN f.Recency <= r.Q75 THEN 2 ELSE 1 END
         ELSE
           CASE WHEN f.Recency <= r.Q50 / 2 THEN 4 WHEN f.Recency <= r.Q50 THEN 3
                WHEN f.Recency <= 2 * r.Q50 THEN 2 ELSE 1 END END AS INTEGER) AS R_Quartile,
    CAST(CASE WHEN NOT fq.Fallback THEN
           CASE WHEN f.Frequency <= fq.Q25 THEN 1 WHEN f.Frequency <= fq.Q50 THEN 2
                WHEN f.Frequency <= fq.Q75 THEN 3 ELSE 4 END
         ELSE
           CASE WHEN f.Frequency > 2 * fq.Q50 THEN 4 WHEN f.Frequency > fq.Q50 THEN 3
                WHEN f.Frequency > 1 THEN 2 ELSE 1 END END AS INTEGER) AS F_Quartile,
    CAST(CASE WHEN NOT m.Fallback THEN
           CASE WHEN f.Monetary <= m.Q25 THEN 1 WHEN f.Monetary <= m.Q50 THEN 2
                WHEN f.Monetary <= m.Q75 THEN 3 ELSE 4 END
         ELSE
           CASE WHEN f.Monetary > 2 * m.Q50 THEN 4 WHEN f.Monetary > m.Q50 THEN 3
                WHEN f.Monetary > 0 THEN 2 ELSE 1 END END AS INTEGER) AS M_Quartile
  FROM f, r, fq, m)
SELECT CustomerID, Recency, Frequency, Monetary, R_Quartile, F_Quartile, M_Quartile,
       CAST(R_Quartile + F_Quartile + M_Quartile AS INTEGER) AS RFM_Score,
       CASE WHEN R_Quartile + F_Quartile + M_Quartile >= 9 THEN 'Champions'
            WHEN R_Quartile + F_Quartile + M_Quartile >= 7 THEN 'Loyal Customers'
            WHEN R_Quartile + F_Quartile + M_Quartile >= 5 THEN 'Potential Loyalists'
            WHEN R_Quartile + F_Quartile + M_Quartile >= 3 THEN 'At Risk'
            ELSE 'Lost' END AS RFM_Segment
FROM s
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH r AS ({RFM_SEGMENTS_SQL})
SELECT RFM_Segment AS Segment, count(*) AS Count,
       100.0 * count(*) / (SELECT count(*) FROM r) AS Percentage
FROM r GROUP BY RFM_Segment
"""

SEGMENT_KPIS_SQL = f"""
WITH r AS ({RFM_SEGMENTS_SQL}), f AS ({CUSTOMER_FEATURES_SQL})
SELECT r.RFM_Segment AS Segment, count(*) AS Customers,
       avg(f.Recency) AS AvgRecency, avg(f.Frequency) AS AvgFrequency,
       avg(f.Monetary) AS AvgMonetary, avg(f.AvgPurchaseValue) AS AvgPurchaseValue
FROM r JOIN f USING (CustomerID) GROUP BY r.RFM_Segment
"""

PURCHASE_EVENTS_SQL = f"""
SELECT CustomerID, InvoiceDate, min(InvoiceNo) AS InvoiceNo,
       CAST(sum(Quantity) AS BIGINT) AS Quantity, sum(TotalPrice) AS TotalPrice,
       count(DISTINCT StockCode) AS StockCode
FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY CustomerID, InvoiceDate
"""

PURCHASE_TABLE_SQL = f"""
WITH ev AS ({PURCHASE_EVENTS_SQL}),
seq AS (
  SELECT *,
    lag(InvoiceDate) OVER w AS PrevPurchaseDate,
    lag(Quantity) OVER w AS PrevQuantity,
    lag(TotalPrice) OVER w AS PrevTotalPrice,
    lag(StockCode) OVER w AS PrevUniqueProducts,
    count(*) OVER (PARTITION BY CustomerID) AS PurchaseCount,
    lead(InvoiceDate) OVER w AS NextPurchaseDate
  FROM ev WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate))
SELECT CustomerID, InvoiceDate, InvoiceNo, Quantity, TotalPrice, StockCode,
       PrevPurchaseDate, date_sub('day', PrevPurchaseDate, InvoiceDate) AS DaysSincePrevPurchase,
       PrevQuantity, PrevTotalPrice, PrevUniqueProducts, PurchaseCount, NextPurchaseDate,
       coalesce(date_sub('day', InvoiceDate, NextPurchaseDate), 999) AS DaysUntilNextPurchase,
       CAST(coalesce(date_sub('day', InvoiceDate, NextPurchaseDate), 999) <= 30 AS INTEGER) AS WillPurchaseNextMonth,
       CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS DayOfWeek,
       CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(isodow(InvoiceDate) - 1 IN (5, 6) AS INTEGER) AS IsWeekend
FROM seq WHERE PrevPurchaseDate IS NOT NULL
"""

VALUE_TABLE_SQL = f"""
WITH kept AS (SELECT * FROM ({PURCHASE_TABLE_SQL}) WHERE DaysUntilNextPurchase < 999),
nv AS (SELECT *, lead(TotalPrice) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate) AS NextPurchaseValue
       FROM kept)
SELECT * FROM nv WHERE NextPurchaseValue IS NOT NULL
"""

REPURCHASE_RATE_BY_SEGMENT_SQL = f"""
WITH p AS ({PURCHASE_TABLE_SQL}), r AS ({RFM_SEGMENTS_SQL})
SELECT r.RFM_Segment AS Segment, count(*) AS Events,
       CAST(sum(p.WillPurchaseNextMonth) AS BIGINT) AS Repurchases,
       sum(p.WillPurchaseNextMonth) / count(*) AS Rate,
       count(DISTINCT p.CustomerID) AS Customers
FROM p JOIN r USING (CustomerID) GROUP BY r.RFM_Segment
"""

# Z-scores with the population deviation; a constant column becomes 0.
STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
m AS (SELECT avg(Recency) ar, stddev_pop(Recency) sr, avg(Frequency) af, stddev_pop(Frequency) sf,
             avg(Monetary) am, stddev_pop(Monetary) sm, avg(AvgPurchaseValue) aa, stddev_pop(AvgPurchaseValue) sa,
             avg(TotalItems) ati, stddev_pop(TotalItems) sti, avg(UniqueProducts) au, stddev_pop(UniqueProducts) su,
             avg(AvgItemsPerPurchase) ai, stddev_pop(AvgItemsPerPurchase) si FROM f)
SELECT CustomerID,
  CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - ar) / sr END AS Recency,
  CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - af) / sf END AS Frequency,
  CASE WHEN sm = 0 THEN 0.0 ELSE (Monetary - am) / sm END AS Monetary,
  CASE WHEN sa = 0 THEN 0.0 ELSE (AvgPurchaseValue - aa) / sa END AS AvgPurchaseValue,
  CASE WHEN sti = 0 THEN 0.0 ELSE (TotalItems - ati) / sti END AS TotalItems,
  CASE WHEN su = 0 THEN 0.0 ELSE (UniqueProducts - au) / su END AS UniqueProducts,
  CASE WHEN si = 0 THEN 0.0 ELSE (AvgItemsPerPurchase - ai) / si END AS AvgItemsPerPurchase
FROM f, m
"""

# Day and month names decoded after trimming and ignoring case.
ENCODE_CALENDAR_NAMES_SQL = """
WITH r AS (
  SELECT RequestID,
    CASE lower(trim(DayName)) WHEN 'monday' THEN 0 WHEN 'tuesday' THEN 1 WHEN 'wednesday' THEN 2
      WHEN 'thursday' THEN 3 WHEN 'friday' THEN 4 WHEN 'saturday' THEN 5 WHEN 'sunday' THEN 6 END AS DayOfWeek,
    CASE lower(trim(MonthName)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3
      WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
      WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS Month
  FROM scoring_requests)
SELECT RequestID, CAST(DayOfWeek AS INTEGER) AS DayOfWeek, CAST(Month AS INTEGER) AS Month,
       CAST(CASE WHEN DayOfWeek IS NULL THEN NULL WHEN DayOfWeek IN (5, 6) THEN 1 ELSE 0 END AS INTEGER) AS IsWeekend
FROM r
"""

# Daily totals over all sales.
DAILY_SALES_SQL = f"""
SELECT CAST(InvoiceDate AS DATE) AS InvoiceDay, count(*) AS Lines, count(DISTINCT InvoiceNo) AS Invoices,
       count(DISTINCT CustomerID) AS Customers, CAST(sum(Quantity) AS BIGINT) AS Items,
       sum(TotalPrice) AS Revenue
FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY CAST(InvoiceDate AS DATE)
"""

# Export lines parsed by the same rules: fields cut by a regular expression
# (quoted fields may hold commas and doubled quotes), null tokens, strict
# number and date formats; only valid lines are returned.
INGEST_EXPORT_FILES_SQL = r"""
WITH t AS (
  SELECT FileName, LineNo,
         regexp_replace(regexp_replace(Line, '^' || chr(65279), ''), '\r$', '') AS txt
  FROM export_lines),
d AS (
  SELECT FileName, LineNo, txt,
         regexp_full_match(txt, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS quoted,
         regexp_extract_all(txt, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
  FROM t WHERE trim(txt) <> ''
    AND txt <> 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'),
f AS (
  SELECT FileName, LineNo, quoted, len(raw) AS n,
         list_transform(raw, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS v
  FROM d),
g AS (
  SELECT FileName, LineNo, quoted, n,
         list_transform(v, lambda x: CASE WHEN x IN ('', 'NA', 'null') THEN NULL ELSE x END) AS v
  FROM f),
c AS (
  SELECT FileName, LineNo, quoted, n, v[1] AS InvoiceNo, v[2] AS StockCode, v[3] AS Description,
         v[4] AS q, v[5] AS dt, v[6] AS p, v[7] AS cid, v[8] AS Country,
         CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+') THEN TRY_CAST(v[4] AS BIGINT) END AS Quantity,
         CASE WHEN regexp_full_match(v[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(v[5], '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(v[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(v[5], '%m/%d/%Y %H:%M') END AS InvoiceDate,
         CASE WHEN v[6] = 'NaN' THEN 'NaN'::DOUBLE
              WHEN regexp_full_match(v[6], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(v[6] AS DOUBLE)
              END AS UnitPrice,
         CASE WHEN regexp_full_match(v[7], '[+-]?[0-9]+([.]0)?')
                THEN TRY_CAST(regexp_extract(v[7], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS CustomerID
  FROM g)
SELECT FileName, LineNo, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM c
WHERE quoted AND n = 8
  AND (q IS NULL OR Quantity IS NOT NULL) AND (dt IS NULL OR InvoiceDate IS NOT NULL)
  AND (p IS NULL OR UnitPrice IS NOT NULL) AND (cid IS NULL OR CustomerID IS NOT NULL)
"""

# Customer features over raw invoice lines plus the valid export lines.
ALL_CHANNEL_CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_SQL.replace(
    "FROM invoice_lines",
    f"FROM (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country "
    f"FROM invoice_lines UNION ALL SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, "
    f"UnitPrice, CustomerID, Country FROM ({INGEST_EXPORT_FILES_SQL}))")

CHURN_COHORTS_SQL = f"""
WITH s AS ({CLEAN_INVOICE_LINES_SQL}),
m AS (SELECT DISTINCT CustomerID, CAST(Year * 12 + Month - 1 AS INT) AS b FROM s),
f AS (SELECT CustomerID, min(b) AS a FROM m GROUP BY CustomerID),
r AS (SELECT a, f.CustomerID, max(CAST(b = a + 3 AS INT)) AS r3, max(CAST(b = a + 6 AS INT)) AS r6,
             max(CAST(b = a + 9 AS INT)) AS r9 FROM f JOIN m USING (CustomerID) GROUP BY ALL)
SELECT CAST(a // 12 AS INT) AS Year, CAST(a % 12 + 1 AS INT) AS Month, count(*) AS Customers,
       CASE WHEN (SELECT max(b) FROM m) > a + 3 THEN avg(r3) END AS Retained3,
       CASE WHEN (SELECT max(b) FROM m) > a + 6 THEN avg(r6) END AS Retained6,
       CASE WHEN (SELECT max(b) FROM m) > a + 9 THEN avg(r9) END AS Retained9
FROM r GROUP BY a"""

RETURNS_BY_PRODUCT_SQL = f"""
WITH sold AS (SELECT StockCode, sum(Quantity) AS n FROM ({CLEAN_INVOICE_LINES_SQL}) GROUP BY ALL),
back AS (SELECT StockCode, sum(abs(Quantity)) AS n FROM invoice_lines
         WHERE InvoiceNo LIKE 'C%' AND Quantity <> 0 AND UnitPrice > 0 AND CAST(UnitPrice AS VARCHAR) <> 'nan'
           AND Description IS NOT NULL AND CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY ALL)
SELECT StockCode, CAST(coalesce(sold.n, 0) AS BIGINT) AS SoldItems, CAST(coalesce(back.n, 0) AS BIGINT) AS ReturnedItems,
       coalesce(back.n, 0) / sold.n AS ReturnRate
FROM sold FULL JOIN back USING (StockCode)"""

PRODUCT_AFFINITY_SQL = f"""
WITH h AS (SELECT DISTINCT Country, InvoiceNo, StockCode FROM ({CLEAN_INVOICE_LINES_SQL})),
n AS (SELECT Country, count(DISTINCT InvoiceNo) AS N FROM h GROUP BY ALL),
c AS (SELECT Country, StockCode, count(*) AS k FROM h GROUP BY ALL),
p AS (SELECT a.Country, a.StockCode AS StockCodeA, b.StockCode AS StockCodeB, count(*) AS Together
      FROM h a JOIN h b ON a.Country = b.Country AND a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL)
SELECT p.*, x.k AS InvoicesA, y.k AS InvoicesB, Together * N / (x.k * y.k) AS Lift
FROM p JOIN n USING (Country) JOIN c x ON x.Country = p.Country AND x.StockCode = StockCodeA
JOIN c y ON y.Country = p.Country AND y.StockCode = StockCodeB WHERE Together * N > x.k * y.k"""

# Segments as of every month's end, each month scored by its own quartiles.
RFM_SEGMENT_MIGRATION_SQL = f"""
WITH sales AS (SELECT *, Year * 12 + Month - 1 AS M FROM ({CLEAN_INVOICE_LINES_SQL})),
months AS (SELECT unnest(generate_series((SELECT min(M) FROM sales), (SELECT max(M) FROM sales))) AS S),
seen AS (SELECT months.S, sales.* FROM sales JOIN months ON sales.M <= months.S),
ends AS (SELECT S, max(InvoiceDate) AS Latest FROM seen GROUP BY S),
f AS (
  SELECT S, CustomerID, date_sub('day', max(InvoiceDate), any_value(Latest)) AS R,
         count(DISTINCT InvoiceNo) AS F, sum(TotalPrice) AS V
  FROM seen JOIN ends USING (S) GROUP BY S, CustomerID),
q AS (
  SELECT S, quantile_cont(CAST(R AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS r,
         quantile_cont(CAST(F AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS f,
         quantile_cont(V, [0, 0.25, 0.5, 0.75, 1]) AS v
  FROM f GROUP BY S),
scores AS (
  SELECT f.S, f.CustomerID,
    CASE WHEN len(list_distinct(q.r)) = 5 THEN 4 - (f.R > q.r[2])::INT - (f.R > q.r[3])::INT - (f.R > q.r[4])::INT
         ELSE 4 - (f.R > q.r[3] / 2)::INT - (f.R > q.r[3])::INT - (f.R > 2 * q.r[3])::INT END
    + CASE WHEN len(list_distinct(q.f)) = 5 THEN 1 + (f.F > q.f[2])::INT + (f.F > q.f[3])::INT + (f.F > q.f[4])::INT
           WHEN f.F > 2 * q.f[3] THEN 4 WHEN f.F > q.f[3] THEN 3 WHEN f.F > 1 THEN 2 ELSE 1 END
    + CASE WHEN len(list_distinct(q.v)) = 5 THEN 1 + (f.V > q.v[2])::INT + (f.V > q.v[3])::INT + (f.V > q.v[4])::INT
           WHEN f.V > 2 * q.v[3] THEN 4 WHEN f.V > q.v[3] THEN 3 WHEN f.V > 0 THEN 2 ELSE 1 END AS Score
  FROM f JOIN q USING (S)),
named AS (
  SELECT *, CASE WHEN Score >= 9 THEN 'Champions' WHEN Score >= 7 THEN 'Loyal Customers'
                 WHEN Score >= 5 THEN 'Potential Loyalists' ELSE 'At Risk' END AS Segment FROM scores)
SELECT CAST(b.S // 12 AS INTEGER) AS Year, CAST(b.S % 12 + 1 AS INTEGER) AS Month,
       a.Segment AS FromSegment, b.Segment AS ToSegment, count(*) AS Customers
FROM named a JOIN named b ON a.CustomerID = b.CustomerID AND b.S = a.S + 1
GROUP BY ALL
"""

REPURCHASE_SURVIVAL_SQL = f"""
WITH ev AS ({PURCHASE_EVENTS_SQL}),
gaps AS (
  SELECT row_number() OVER w AS N, lead(InvoiceDate) OVER w IS NOT NULL AS Ended,
         date_sub('day', InvoiceDate, coalesce(lead(InvoiceDate) OVER w, (SELECT max(InvoiceDate) FROM ev))) AS Days
  FROM ev WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate)),
lengths AS (SELECT N, Days, count(*) AS Returned FROM gaps WHERE Ended GROUP BY N, Days),
risk AS (
  SELECT l.N, l.Days, l.Returned, count(*) AS AtRisk
  FROM lengths l JOIN gaps g ON g.N = l.N AND g.Days >= l.Days GROUP BY l.N, l.Days, l.Returned)
SELECT a.N AS PurchaseNumber, a.Days, a.AtRisk, a.Returned, product(1 - b.Returned / b.AtRisk) AS StillAway
FROM risk a JOIN risk b ON a.N = b.N AND b.Days <= a.Days
GROUP BY a.N, a.Days, a.AtRisk, a.Returned
"""

REQUEST_OUTCOMES_SQL = f"""
WITH ev AS ({PURCHASE_EVENTS_SQL}),
latest AS (SELECT max(InvoiceDate) AS Latest FROM ev),
found AS (
  SELECT r.RequestID, count(*) AS n, min_by(e.TotalPrice, e.InvoiceDate) AS nxt, sum(e.TotalPrice) AS revenue
  FROM scoring_requests r JOIN ev e ON e.CustomerID = r.CustomerID AND e.InvoiceDate > r.RequestedAt
   AND e.InvoiceDate < r.RequestedAt + INTERVAL 31 DAY GROUP BY r.RequestID),
s AS (SELECT *, CustomerID IS NOT NULL AND RequestedAt + INTERVAL 31 DAY <= Latest AS Settled FROM scoring_requests, latest)
SELECT RequestID, CASE WHEN Settled THEN CAST(n IS NOT NULL AS INTEGER) END AS Purchased,
       CASE WHEN Settled THEN coalesce(n, 0) END AS Purchases, CASE WHEN Settled THEN nxt END AS NextPurchaseValue,
       CASE WHEN Settled THEN coalesce(revenue, 0) END AS Revenue
FROM s LEFT JOIN found USING (RequestID)
"""

BUYING_SPREES_SQL = f"""
WITH sales AS ({CLEAN_INVOICE_LINES_SQL}),
marked AS (
  SELECT *, coalesce(InvoiceDate - lag(InvoiceDate) OVER w >= INTERVAL 168 HOUR, true) AS Starts
  FROM sales WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate)),
numbered AS (SELECT *, sum(Starts::INT) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate) AS Spree FROM marked)
SELECT CustomerID, min(InvoiceDate) AS StartedAt, max(InvoiceDate) AS EndedAt, count(DISTINCT InvoiceNo) AS Invoices,
       CAST(sum(Quantity) AS BIGINT) AS Items, sum(TotalPrice) AS Revenue
FROM numbered GROUP BY CustomerID, Spree
"""

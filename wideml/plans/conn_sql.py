"""Reference SQL (DuckDB dialect) for connection queries with exact answers.

Each constant states what a query returns as plain SQL over the raw tables,
registered as views under their table names; tests compare the Spark
results with them. They are specifications, not the implementation.
"""

# Kept delivery per conn_id, strict parsing, clean labels, validity.
CONN_VALIDATED_CTE = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY conn_id
    ORDER BY received_ts ASC NULLS FIRST, label ASC NULLS FIRST,
      duration ASC NULLS FIRST, protocol ASC NULLS FIRST, service ASC NULLS FIRST,
      conn_flag ASC NULLS FIRST, src_bytes ASC NULLS FIRST, dst_bytes ASC NULLS FIRST,
      land ASC NULLS FIRST, wrong_fragment ASC NULLS FIRST, urgent ASC NULLS FIRST,
      hot ASC NULLS FIRST, failed_logins ASC NULLS FIRST, logged_in ASC NULLS FIRST,
      compromised ASC NULLS FIRST, root_shell ASC NULLS FIRST, su_attempted ASC NULLS FIRST,
      root_ops ASC NULLS FIRST, file_creations ASC NULLS FIRST, shells ASC NULLS FIRST,
      access_files ASC NULLS FIRST, outbound_cmds ASC NULLS FIRST, is_host_login ASC NULLS FIRST,
      is_guest_login ASC NULLS FIRST, conn_count ASC NULLS FIRST, srv_count ASC NULLS FIRST,
      serror_rate ASC NULLS FIRST, srv_serror_rate ASC NULLS FIRST, rerror_rate ASC NULLS FIRST,
      srv_rerror_rate ASC NULLS FIRST, same_srv_rate ASC NULLS FIRST, diff_srv_rate ASC NULLS FIRST,
      srv_diff_host_rate ASC NULLS FIRST, dst_host_count ASC NULLS FIRST,
      dst_host_srv_count ASC NULLS FIRST, dst_host_same_srv_rate ASC NULLS FIRST,
      dst_host_diff_srv_rate ASC NULLS FIRST, dst_host_same_src_port_rate ASC NULLS FIRST,
      dst_host_srv_diff_host_rate ASC NULLS FIRST, dst_host_serror_rate ASC NULLS FIRST,
      dst_host_srv_serror_rate ASC NULLS FIRST, dst_host_rerror_rate ASC NULLS FIRST,
      dst_host_srv_rerror_rate ASC NULLS FIRST, src_host ASC NULLS FIRST, event_ts ASC NULLS FIRST
  ) AS rn
  FROM conn_records
),
kept AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
parsed AS (
  SELECT conn_id, src_host, event_ts, received_ts, label AS raw_label,
    CASE WHEN regexp_full_match(trim(COLUMNS(* EXCLUDE (conn_id, src_host, event_ts, received_ts, label)), ' ' || chr(9)),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(COLUMNS(* EXCLUDE (conn_id, src_host, event_ts, received_ts, label)), ' ' || chr(9)) AS DOUBLE))
         THEN TRY_CAST(trim(COLUMNS(* EXCLUDE (conn_id, src_host, event_ts, received_ts, label)), ' ' || chr(9)) AS DOUBLE)
    END,
    CASE WHEN length(lower(trim(label))) > 0 THEN lower(trim(label)) END AS clean_label
  FROM kept
),
typed AS (
  SELECT * EXCLUDE (raw_label, clean_label), clean_label AS label
  FROM parsed
  WHERE clean_label IS NOT NULL
    AND list_count([*COLUMNS(* EXCLUDE (conn_id, src_host, event_ts, received_ts, raw_label, clean_label))]) = 41
)
"""

CONN_TYPED_RECORDS_SQL = CONN_VALIDATED_CTE + "SELECT * FROM typed"

CONN_LABEL_INDEX_SQL = CONN_VALIDATED_CTE + """
SELECT label, records, records / sum(records) OVER () AS share,
       CAST(row_number() OVER (ORDER BY records DESC, label) - 1 AS DOUBLE) AS label_index
FROM (SELECT label, count(*) AS records FROM typed GROUP BY label)
"""

# Holdout runs, keyed split of every valid record.
CONN_SPLITS_CTE = """,
runs AS (SELECT run, seed FROM study_seeds WHERE study = 'holdout'),
splits AS (
  SELECT r.run, r.seed, t.conn_id,
    CASE WHEN CAST(concat('0x', substr(md5(CAST(r.seed AS VARCHAR) || ':' || CAST(t.conn_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000
         THEN 'train' ELSE 'test' END AS part
  FROM typed t CROSS JOIN runs r
)
"""

CONN_SPLIT_ASSIGNMENT_SQL = CONN_VALIDATED_CTE + CONN_SPLITS_CTE + "SELECT * FROM splits"

CONN_LATE_ARRIVALS_SQL = CONN_VALIDATED_CTE + """
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000) AS late_records,
       max((epoch_us(received_ts) - epoch_us(event_ts)) / 1e6) AS max_delay_seconds
FROM kept GROUP BY 1
"""

# Multinomial naive Bayes per holdout run, in long form over features.
CONN_NAIVE_BAYES_CTE = """,
classes AS (
  SELECT label, CAST(row_number() OVER (ORDER BY records DESC, label) - 1 AS INTEGER) AS class_index
  FROM (SELECT label, count(*) AS records FROM typed GROUP BY label)
),
k AS (SELECT count(*) AS k FROM classes),
long AS (
  SELECT * FROM (SELECT * EXCLUDE (src_host, event_ts, received_ts, label), label FROM typed)
  UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (conn_id, label))))
),
train AS (
  SELECT s.run, l.label, l.feature, l.x
  FROM long l JOIN splits s ON s.conn_id = l.conn_id WHERE s.part = 'train'
),
grid AS (
  SELECT r.run, c.label, c.class_index, f.feature
  FROM runs r CROSS JOIN classes c CROSS JOIN (SELECT DISTINCT feature FROM long) f
),
sums AS (
  SELECT g.run, g.label, g.class_index, g.feature, coalesce(sum(t.x), 0) AS s
  FROM grid g LEFT JOIN train t ON t.run = g.run AND t.label = g.label AND t.feature = g.feature
  GROUP BY ALL
),
counts AS (
  SELECT r.run, c.label, c.class_index,
    (SELECT count(*) FROM splits s JOIN typed t ON t.conn_id = s.conn_id
      WHERE s.run = r.run AND s.part = 'train' AND t.label = c.label) AS n_c
  FROM runs r CROSS JOIN classes c
),
priors AS (
  SELECT run, label, class_index,
    ln((n_c + 1) / (sum(n_c) OVER (PARTITION BY run) + (SELECT k FROM k))) AS prior
  FROM counts
),
weights AS (
  SELECT run, label, class_index, feature,
    ln((s + 1) / (sum(s) OVER (PARTITION BY run, label) + 41)) AS w
  FROM sums
),
scores AS (
  SELECT s.run, s.seed, l.conn_id, w.class_index, w.label AS cls, p.prior + sum(l.x * w.w) AS score
  FROM splits s JOIN long l ON l.conn_id = s.conn_id
  JOIN weights w ON w.run = s.run AND w.feature = l.feature
  JOIN priors p ON p.run = s.run AND p.label = w.label
  WHERE s.part = 'test'
  GROUP BY s.run, s.seed, l.conn_id, w.class_index, w.label, p.prior
),
predictions AS (
  SELECT run, seed, conn_id, arg_max(cls, struct_pack(score := score, neg := -class_index)) AS prediction
  FROM scores GROUP BY run, seed, conn_id
),
scored AS (
  SELECT p.run, p.seed, p.conn_id, t.label, p.prediction
  FROM predictions p JOIN typed t ON t.conn_id = p.conn_id
)
"""

CONN_NAIVE_BAYES_PREDICTIONS_SQL = (
    CONN_VALIDATED_CTE + CONN_SPLITS_CTE + CONN_NAIVE_BAYES_CTE + "SELECT * FROM scored"
)

CONN_CONFUSION_COUNTS_SQL = (
    CONN_VALIDATED_CTE + CONN_SPLITS_CTE + CONN_NAIVE_BAYES_CTE
    + "SELECT run, seed, label, prediction, count(*) AS records FROM scored GROUP BY ALL"
)

CONN_ACCURACY_BY_SERVICE_SQL = (
    CONN_VALIDATED_CTE + CONN_SPLITS_CTE + CONN_NAIVE_BAYES_CTE + """
SELECT s.run, s.seed, t.service, count(*) AS records,
       count(*) FILTER (WHERE s.prediction = s.label) AS correct,
       count(*) FILTER (WHERE s.prediction = s.label) / count(*) AS accuracy
FROM scored s JOIN typed t ON t.conn_id = s.conn_id GROUP BY ALL
""")

"""Reference SQL (DuckDB dialect) for survey queries with exact answers.

Written over the raw tables registered as views under their names; tests
compare the Spark results with them.
"""

# Distinct rows; valid when every item is present and in range (or the
# unknown code) and every target is 0 or 1. Long form over the codebook.
SURVEY_VALIDATED_CTE = """
WITH uniq AS (SELECT DISTINCT * FROM survey_responses),
cells AS (
  SELECT * FROM uniq
  UNPIVOT INCLUDE NULLS (v FOR item IN (COLUMNS(* EXCLUDE (respondent_id, interviewed_on))))
),
checked AS (
  SELECT c.respondent_id, i.item, i.position, c.v,
    CASE WHEN c.v IS NULL THEN 'missing'
         WHEN i.kind = 'target' AND c.v NOT IN (0, 1) THEN 'out_of_range'
         WHEN i.kind <> 'target' AND NOT (c.v BETWEEN i.min_code AND i.max_code
              OR (i.unknown_code IS NOT NULL AND c.v = i.unknown_code)) THEN 'out_of_range'
    END AS reason
  FROM cells c JOIN survey_items i ON i.item = c.item
),
first_bad AS (
  SELECT respondent_id, arg_min(item, position) AS bad_column,
         arg_min(reason, position) AS reason,
         arg_min(struct_pack(v := v), position).v AS bad_value
  FROM checked WHERE reason IS NOT NULL GROUP BY respondent_id
),
typed AS (
  SELECT r.* FROM uniq r WHERE r.respondent_id NOT IN (SELECT respondent_id FROM first_bad)
)
"""

SURVEY_TYPED_SQL = SURVEY_VALIDATED_CTE + "SELECT * FROM typed"

SURVEY_QUARANTINE_SQL = SURVEY_VALIDATED_CTE + """
SELECT respondent_id, reason, bad_column, CAST(bad_value AS INTEGER) AS bad_value FROM first_bad
"""

SURVEY_SPLITS_CTE = """,
seeds AS (SELECT seed FROM study_seeds WHERE study = 'sweep'),
splits AS (
  SELECT s.seed, t.respondent_id,
    CASE WHEN CAST(concat('0x', substr(md5(CAST(s.seed AS VARCHAR) || ':' || CAST(t.respondent_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000
         THEN 'train' ELSE 'test' END AS part
  FROM typed t CROSS JOIN seeds s
)
"""

SURVEY_SPLIT_ASSIGNMENT_SQL = SURVEY_VALIDATED_CTE + SURVEY_SPLITS_CTE + "SELECT * FROM splits"

SURVEY_FOLD_ASSIGNMENT_SQL = SURVEY_VALIDATED_CTE + SURVEY_SPLITS_CTE + """
SELECT seed, respondent_id,
  CAST(CAST(concat('0x', substr(md5('fold:' || CAST(seed AS VARCHAR) || ':' || CAST(respondent_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM splits WHERE part = 'train'
"""

SURVEY_TARGET_PREVALENCE_SQL = SURVEY_VALIDATED_CTE + """,
long AS (
  SELECT * FROM (SELECT conductonly, antisocdx2, avoidpdx2, deppddx2, obcomdx2, paradx2,
                        schizdx2, histdx2, dep, pan, agora, socphob, specphob, anx FROM typed)
  UNPIVOT (y FOR target IN (COLUMNS(*)))
)
SELECT target, count(*) AS respondents, CAST(sum(y) AS BIGINT) AS positives,
       sum(y) / count(*) AS positive_rate,
       greatest(sum(y) / count(*), 1 - sum(y) / count(*)) AS majority_rate,
       CASE WHEN 2 * sum(y) > count(*) THEN 1 ELSE 0 END AS majority_value
FROM long GROUP BY target
"""

"""Jobs over the competition tables: per-user features and their building blocks.

The competition flow scores users from five raw sources (profile, loan time,
bank trades, browsing, card bills) and a label file.  These jobs expose each
stage as its own table so that a data team can inspect, test and reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import features as X
from lendscope.sources.tables import PROFILE_COLUMNS, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def bank_trade_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: mean income and spending amounts, last income and spending times."""
    return X.bank_trade_features(_t(spark, folder, "bank_detail"))


BANK_TRADE_FEATURES_SQL = """
SELECT uid,
       avg(CASE WHEN trade_type = 0 THEN trade_amount END) AS income,
       avg(CASE WHEN trade_type = 1 THEN trade_amount END) AS outcome,
       arg_max(tm_encode, seq) FILTER (WHERE trade_type = 0 AND tm_encode IS NOT NULL) AS income_tm,
       arg_max(tm_encode, seq) FILTER (WHERE trade_type = 1 AND tm_encode IS NOT NULL) AS outcome_tm
FROM bank_detail GROUP BY uid
"""


def browse_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: summed browse_data over every stored browsing row, and the row count."""
    return X.browse_volume(_t(spark, folder, "browse_history"))


BROWSE_VOLUME_SQL = """
SELECT uid, CAST(sum(browse_data) AS BIGINT) AS browse_data, count(*) AS rows
FROM browse_history GROUP BY uid
"""


def bill_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: last bill time and bank in file order, mean of the other bill columns."""
    return X.bill_features(_t(spark, folder, "bill_detail"))


BILL_FEATURES_SQL = """
SELECT uid,
       arg_max(time, seq) FILTER (WHERE time IS NOT NULL) AS time,
       arg_max(bank_id, seq) FILTER (WHERE bank_id IS NOT NULL) AS bank_id,
       avg(prior_account) AS prior_account, avg(prior_repay) AS prior_repay, avg(credit_limit) AS credit_limit,
       avg(account_balance) AS account_balance, avg(minimum_repay) AS minimum_repay,
       avg(consume_count) AS consume_count, avg(account) AS account, avg(adjust_account) AS adjust_account,
       avg(circulated_interest) AS circulated_interest, avg(available_balance) AS available_balance,
       avg(cash_limit) AS cash_limit, avg(repay_state) AS repay_state
FROM bill_detail GROUP BY uid
"""


def pre_loan_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with a loan time: trade, browsing and bill features from events up to that time only."""
    names = ["loan_time", "bank_detail", "browse_history", "bill_detail", "overdue_train"]
    return X.pre_loan_feature_table(*(_t(spark, folder, name) for name in names))


PRE_LOAN_FEATURE_TABLE_SQL = """
WITH l AS (SELECT uid, max(loan_time) AS loan_time FROM loan_time GROUP BY uid),
t AS (SELECT b.uid,
             avg(CASE WHEN trade_type = 0 THEN trade_amount END) AS income,
             avg(CASE WHEN trade_type = 1 THEN trade_amount END) AS outcome,
             arg_max(tm_encode, seq) FILTER (WHERE trade_type = 0) AS income_tm,
             arg_max(tm_encode, seq) FILTER (WHERE trade_type = 1) AS outcome_tm
      FROM bank_detail b JOIN l ON b.uid = l.uid AND tm_encode <> 0 AND tm_encode <= loan_time GROUP BY b.uid),
v AS (SELECT b.uid, CAST(sum(browse_data) AS BIGINT) AS browse_data
      FROM browse_history b JOIN l ON b.uid = l.uid AND tm_encode_2 <> 0 AND tm_encode_2 <= loan_time GROUP BY b.uid),
c AS (SELECT b.uid, arg_max(time, seq) AS time, arg_max(bank_id, seq) FILTER (WHERE bank_id IS NOT NULL) AS bank_id,
             avg(prior_account) AS prior_account, avg(prior_repay) AS prior_repay, avg(credit_limit) AS credit_limit,
             avg(account_balance) AS account_balance, avg(minimum_repay) AS minimum_repay,
             avg(consume_count) AS consume_count, avg(account) AS account, avg(adjust_account) AS adjust_account,
             avg(circulated_interest) AS circulated_interest, avg(available_balance) AS available_balance,
             avg(cash_limit) AS cash_limit, avg(repay_state) AS repay_state
      FROM bill_detail b JOIN l ON b.uid = l.uid AND time <> 0 AND time <= loan_time GROUP BY b.uid),
o AS (SELECT uid, max(label) AS label FROM overdue_train GROUP BY uid)
SELECT l.uid, l.loan_time, income, outcome, income_tm, outcome_tm, browse_data, c.time, bank_id, prior_account,
       prior_repay, credit_limit, account_balance, minimum_repay, consume_count, account, adjust_account,
       circulated_interest, available_balance, cash_limit, repay_state, l.loan_time - c.time AS tm,
       CAST(coalesce(o.label, 2) AS INTEGER) AS label
FROM l LEFT JOIN t ON t.uid = l.uid LEFT JOIN v ON v.uid = l.uid LEFT JOIN c ON c.uid = l.uid LEFT JOIN o ON o.uid = l.uid
"""


def loan_bill_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: loan time, last bill time in file order, and their difference."""
    return X.loan_bill_gap(_t(spark, folder, "loan_time"), _t(spark, folder, "bill_detail"))


LOAN_BILL_GAP_SQL = """
WITH l AS (SELECT uid, max(loan_time) AS loan_time FROM loan_time GROUP BY uid),
b AS (SELECT uid, arg_max(time, seq) FILTER (WHERE time IS NOT NULL) AS last_bill_time
      FROM bill_detail GROUP BY uid)
SELECT coalesce(l.uid, b.uid) AS uid, l.loan_time, b.last_bill_time, l.loan_time - b.last_bill_time AS tm
FROM l FULL OUTER JOIN b ON l.uid = b.uid
"""

_SIX = ["user_info", "loan_time", "bank_detail", "browse_history", "bill_detail", "overdue_train"]


def label_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Every competition user tagged 'train' (labelled 0/1) or 'score' (label 2)."""
    tables = [_t(spark, folder, n) for n in _SIX]
    return X.label_partition(X.all_users(*tables), tables[-1])


LABEL_PARTITION_SQL = """
WITH u AS (SELECT uid FROM user_info UNION SELECT uid FROM loan_time UNION SELECT uid FROM bank_detail
           UNION SELECT uid FROM browse_history UNION SELECT uid FROM bill_detail UNION SELECT uid FROM overdue_train),
l AS (SELECT uid, max(label) AS label FROM overdue_train GROUP BY uid)
SELECT u.uid, CAST(coalesce(l.label, 2) AS INTEGER) AS label,
       CASE WHEN coalesce(l.label, 2) IN (0, 1) THEN 'train' ELSE 'score' END AS part
FROM u LEFT JOIN l ON u.uid = l.uid
"""


def profile_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form one-hot indicators of the five profile codes, one row per (user, level)."""
    profile = _t(spark, folder, "user_info").distinct()
    return X.one_hot_long(profile, X.profile_levels(profile))


PROFILE_ONE_HOT_SQL = """
WITH p AS (SELECT DISTINCT * FROM user_info),
s AS (SELECT uid, 'sex' AS col, sex AS v FROM p UNION ALL SELECT uid, 'occupation', occupation FROM p
      UNION ALL SELECT uid, 'education', education FROM p UNION ALL SELECT uid, 'marry', marry FROM p
      UNION ALL SELECT uid, 'place', place FROM p),
lv AS (SELECT DISTINCT col, v AS level FROM s WHERE v IS NOT NULL)
SELECT DISTINCT s.uid, lv.col || '_' || CAST(lv.level AS VARCHAR) AS feature,
       CAST(CASE WHEN s.v = lv.level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM s JOIN lv ON s.col = lv.col
"""


def profile_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Mode of each profile column, its count and how many nulls it replaces."""
    profile = _t(spark, folder, "user_info").distinct()
    modes = X.column_modes(profile, PROFILE_COLUMNS)
    return modes.select("column", F.coalesce(F.col("mode"), F.lit(0.0)).cast("int").alias("mode"),
                        "mode_count", F.col("nulls").alias("n_filled"))


PROFILE_MODES_SQL = """
WITH p AS (SELECT DISTINCT * FROM user_info),
s AS (SELECT 'sex' AS col, sex AS v FROM p UNION ALL SELECT 'occupation', occupation FROM p
      UNION ALL SELECT 'education', education FROM p UNION ALL SELECT 'marry', marry FROM p
      UNION ALL SELECT 'place', place FROM p),
c AS (SELECT col, v, count(*) AS n FROM s WHERE v IS NOT NULL GROUP BY col, v),
r AS (SELECT col, v, n, row_number() OVER (PARTITION BY col ORDER BY n DESC, v) AS k FROM c),
cols AS (SELECT * FROM (VALUES ('sex'), ('occupation'), ('education'), ('marry'), ('place')) AS t(col))
SELECT cols.col AS "column", CAST(coalesce(r.v, 0) AS INTEGER) AS mode, CAST(coalesce(r.n, 0) AS BIGINT) AS mode_count,
       CAST((SELECT count(*) FROM s WHERE s.col = cols.col AND s.v IS NULL) AS BIGINT) AS n_filled
FROM cols LEFT JOIN r ON r.col = cols.col AND r.k = 1
"""

_UNKNOWN_CODED = ["sex", "occupation", "education", "marry"]


def profile_unknown_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows with the unknown code 0 replaced by each column's mode (0 counts too)."""
    profile = _t(spark, folder, "user_info").distinct().select("uid", *_UNKNOWN_CODED)
    modes = X.fitted_modes(profile, _UNKNOWN_CODED)
    return X.impute_sentinel(profile, _UNKNOWN_CODED, modes, sentinel=0)


PROFILE_UNKNOWN_IMPUTATION_SQL = """
WITH p AS (SELECT DISTINCT * FROM user_info),
s AS (SELECT 'sex' AS col, sex AS v FROM p UNION ALL SELECT 'occupation', occupation FROM p
      UNION ALL SELECT 'education', education FROM p UNION ALL SELECT 'marry', marry FROM p),
c AS (SELECT col, v, count(*) AS n FROM s WHERE v IS NOT NULL GROUP BY col, v),
r AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY n DESC, v) AS k FROM c),
m AS (SELECT max(CASE WHEN col = 'sex' THEN v END) AS m_sex, max(CASE WHEN col = 'occupation' THEN v END) AS m_occ,
             max(CASE WHEN col = 'education' THEN v END) AS m_edu, max(CASE WHEN col = 'marry' THEN v END) AS m_mar
      FROM r WHERE k = 1)
SELECT uid,
       CAST(CASE WHEN sex = 0 THEN coalesce(m_sex, 0) ELSE sex END AS INTEGER) AS sex,
       CAST(CASE WHEN occupation = 0 THEN coalesce(m_occ, 0) ELSE occupation END AS INTEGER) AS occupation,
       CAST(CASE WHEN education = 0 THEN coalesce(m_edu, 0) ELSE education END AS INTEGER) AS education,
       CAST(CASE WHEN marry = 0 THEN coalesce(m_mar, 0) ELSE marry END AS INTEGER) AS marry
FROM p, m
"""


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per competition user: profile presence, activity counts per source, label."""
    return X.user_activity_profile(_t(spark, folder, "user_info"), _t(spark, folder, "bank_detail"),
                                   _t(spark, folder, "browse_history"), _t(spark, folder, "bill_detail"),
                                   _t(spark, folder, "overdue_train"))


USER_ACTIVITY_PROFILE_SQL = """
WITH u AS (SELECT uid FROM user_info UNION SELECT uid FROM bank_detail UNION SELECT uid FROM browse_history
           UNION SELECT uid FROM bill_detail UNION SELECT uid FROM overdue_train),
p AS (SELECT DISTINCT uid FROM user_info),
t AS (SELECT uid, count(*) AS n FROM bank_detail GROUP BY uid),
b AS (SELECT uid, count(*) AS n FROM browse_history GROUP BY uid),
bl AS (SELECT uid, count(*) AS n, sum(CASE WHEN time = 0 THEN 1 ELSE 0 END) AS z FROM bill_detail GROUP BY uid),
l AS (SELECT uid, max(label) AS label FROM overdue_train GROUP BY uid)
SELECT u.uid, p.uid IS NOT NULL AS has_profile, CAST(coalesce(t.n, 0) AS BIGINT) AS trades,
       CAST(coalesce(b.n, 0) AS BIGINT) AS browse_rows, CAST(coalesce(bl.n, 0) AS BIGINT) AS bills,
       CAST(coalesce(bl.z, 0) AS BIGINT) AS zero_time_bills, CAST(coalesce(l.label, 2) AS INTEGER) AS label
FROM u LEFT JOIN p ON u.uid = p.uid LEFT JOIN t ON u.uid = t.uid LEFT JOIN b ON u.uid = b.uid
LEFT JOIN bl ON u.uid = bl.uid LEFT JOIN l ON u.uid = l.uid
"""


def events_after_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with a loan time: trades and bills overall and after the loan time."""
    return X.events_after_loan(_t(spark, folder, "loan_time"), _t(spark, folder, "bank_detail"),
                               _t(spark, folder, "bill_detail"))


EVENTS_AFTER_LOAN_SQL = """
WITH l AS (SELECT uid, max(loan_time) AS loan_time FROM loan_time GROUP BY uid),
t AS (SELECT b.uid, count(*) AS n, sum(CASE WHEN b.tm_encode > l.loan_time THEN 1 ELSE 0 END) AS a
      FROM bank_detail b JOIN l ON b.uid = l.uid GROUP BY b.uid),
bl AS (SELECT b.uid, count(*) AS n, sum(CASE WHEN b.time > l.loan_time THEN 1 ELSE 0 END) AS a
       FROM bill_detail b JOIN l ON b.uid = l.uid GROUP BY b.uid)
SELECT l.uid, CAST(coalesce(t.n, 0) AS BIGINT) AS trades, CAST(coalesce(t.a, 0) AS BIGINT) AS trades_after,
       CAST(coalesce(bl.n, 0) AS BIGINT) AS bills, CAST(coalesce(bl.a, 0) AS BIGINT) AS bills_after
FROM l LEFT JOIN t ON l.uid = t.uid LEFT JOIN bl ON l.uid = bl.uid
"""


def feature_rank_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per bill: max-rank of its credit limit and account balance over all bills."""
    bills = _t(spark, folder, "bill_detail").select("seq", "credit_limit", "account_balance")
    return X.rank_max(bills, "seq", ["credit_limit", "account_balance"])


FEATURE_RANK_MAX_SQL = """
SELECT seq,
       CASE WHEN credit_limit IS NOT NULL THEN count(credit_limit) OVER (ORDER BY credit_limit
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS r_credit_limit,
       CASE WHEN account_balance IS NOT NULL THEN count(account_balance) OVER (ORDER BY account_balance
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS r_account_balance
FROM bill_detail
"""


def applicant_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide one-row-per-user feature table of the competition flow."""
    return X.applicant_feature_table(*[_t(spark, folder, n) for n in _SIX])


def feature_table_train_only_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The same feature table with vocabulary, modes and ranks fitted on labelled users only.

    The users to be scored are transformed with what the labelled users
    taught, as a production scorer would see them, so their own values do not
    leak into the features they are scored on.
    """
    return X.applicant_feature_table(*[_t(spark, folder, n) for n in _SIX], fit_labelled_only=True)

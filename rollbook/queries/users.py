"""User table queries: change data capture, audit trail, exports and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.operators import changes
from rollbook.plans import audit, billing, users
from rollbook.queries.fragments import LATEST_CHANGES
from rollbook.queries.setting import (
    AS_OF,
    LAST_YEAR_END,
    read,
    read_tables,
    create_scratch_warehouse,
)
from rollbook.reports import people
from rollbook.reports.person_matching import match_people
from rollbook.schemas import (
    AUDIT_ARCHIVE,
    DIM_STUDENT_SCD2,
    DIM_USER,
    FACT_INVOICE,
    PUNCH_RAW,
    ROW_AUDIT,
    USER_ATTRIBUTES,
    USER_CHANGES,
)
from rollbook.sources.scratch import new_scratch_path

_ATTRIBUTES = list(USER_ATTRIBUTES)
_AUDIT_ENTRY_COLUMNS = (
    "table_schema",
    "table_name",
    "op",
    "pk_json",
    "before_json",
    "after_json",
)

_USER_COLUMNS_SQL = "user_id, external_ref, full_name, role, email, phone, program_id, joined_on, is_active"
_ROW_IMAGE_SQL = (
    f"json_merge_patch('{{}}', to_json(struct_pack({_USER_COLUMNS_SQL})))::VARCHAR"
)

_REPLAYED_CHANGES_CTE = f"""states AS (
    SELECT DISTINCT user_id, change_id, changed_at, changed_by, if(op = 'D', NULL, {_ROW_IMAGE_SQL}) AS new
    FROM user_changes
    UNION ALL SELECT user_id, NULL, NULL, NULL, {_ROW_IMAGE_SQL} FROM dim_user),
replayed AS (
    SELECT *, lag(new) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST, change_id) AS old
    FROM states QUALIFY change_id IS NOT NULL)"""

_AUDIT_ENTRY_SQL = """'core' AS table_schema, 'dim_user' AS table_name,
    CASE WHEN old IS NULL THEN 'I' WHEN new IS NULL THEN 'D' ELSE 'U' END AS op,
    json_object('user_id', user_id)::VARCHAR AS pk_json, old AS before_json, new AS after_json"""


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the persisted user table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    users.upsert_users(warehouse, warehouse.read(USER_CHANGES))
    return warehouse.read(DIM_USER)


UPSERT_USERS_SQL = f"""
WITH {LATEST_CHANGES}
SELECT * FROM dim_user ANTI JOIN latest USING (user_id)
UNION ALL
SELECT {_USER_COLUMNS_SQL}, coalesce(created_at, first_at), changed_at
FROM latest LEFT JOIN (SELECT user_id, created_at FROM dim_user) USING (user_id) WHERE op <> 'D'
"""


def audit_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit entry for every change in the feed and return the persisted entries."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    audit.audit_feed(warehouse, DIM_USER, warehouse.read(USER_CHANGES))
    return warehouse.table(ROW_AUDIT.name).drop("audit_id", "job_name")


AUDIT_USER_CHANGES_SQL = f"""
WITH {_REPLAYED_CHANGES_CTE}
SELECT change_id, changed_at AS happened_at, changed_by AS happened_by, {_AUDIT_ENTRY_SQL}
FROM replayed WHERE coalesce(old, new) IS NOT NULL
"""


def _get_users_before_and_after(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return snapshots of the user table before and after applying the change feed."""
    before = read(spark, data_dir, DIM_USER).drop(*DIM_USER.stamps)
    latest = changes.get_latest_changes(
        read(spark, data_dir, USER_CHANGES), DIM_USER.key
    )
    return before, changes.apply_changes(before, latest, DIM_USER.key, _ATTRIBUTES)


def audit_state_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feed's net changes to the user table and return the persisted entries."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    before, after = _get_users_before_and_after(spark, data_dir)
    audit.audit_states(
        warehouse, before, after, DIM_USER.key, DIM_USER.namespace, DIM_USER.name
    )
    return warehouse.read(ROW_AUDIT).select(*_AUDIT_ENTRY_COLUMNS)


AUDIT_STATE_DIFF_SQL = f"""
SELECT {_AUDIT_ENTRY_SQL}
FROM (SELECT user_id, {_ROW_IMAGE_SQL} AS old FROM dim_user)
FULL JOIN (SELECT user_id, {_ROW_IMAGE_SQL} AS new FROM ({UPSERT_USERS_SQL})) USING (user_id)
WHERE old IS DISTINCT FROM new
"""


def _build_net_audit_entries(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    net_changes = changes.diff_states(
        *_get_users_before_and_after(spark, data_dir), DIM_USER.key
    ).filter(col("op") == op)
    return changes.build_audit_entries(
        net_changes, DIM_USER.key, DIM_USER.namespace, DIM_USER.name
    )


def inserted_user_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key and after image of each user inserted by the feed."""
    return _build_net_audit_entries(spark, data_dir, changes.INSERT)


INSERTED_USER_IMAGES_SQL = f"{AUDIT_STATE_DIFF_SQL} AND op = 'I'"


def updated_user_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key and before/after images of each user updated by the feed."""
    return _build_net_audit_entries(spark, data_dir, changes.UPDATE)


UPDATED_USER_IMAGES_SQL = f"{AUDIT_STATE_DIFF_SQL} AND op = 'U'"


def deleted_user_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary key and before image of each user deleted by the feed."""
    return _build_net_audit_entries(spark, data_dir, changes.DELETE)


DELETED_USER_IMAGES_SQL = f"{AUDIT_STATE_DIFF_SQL} AND op = 'D'"


def audit_status_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the invoice statuses, audit the changes and return the persisted entries."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with audit.auditing(warehouse, FACT_INVOICE):
        billing.refresh_invoice_status(warehouse, AS_OF)
    return warehouse.read(ROW_AUDIT).select(*_AUDIT_ENTRY_COLUMNS)


def audit_attached_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable auditing on users and invoices, run three jobs and return the audit entries."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    audit.enable_audit(warehouse, DIM_USER.name, FACT_INVOICE.name)
    users.upsert_users(warehouse, warehouse.read(USER_CHANGES))
    billing.post_payments(warehouse)
    billing.refresh_invoice_status(warehouse, AS_OF)
    return warehouse.read(ROW_AUDIT).select(
        "audit_id", "job_name", *_AUDIT_ENTRY_COLUMNS
    )


def users_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the user table as of the end of last year from the audit archive."""
    current, archive = read_tables(spark, data_dir, DIM_USER, AUDIT_ARCHIVE)
    return audit.get_state_as_of(
        DIM_USER, current.drop(*DIM_USER.stamps), archive, LAST_YEAR_END
    )


_BEFORE_IMAGE_FIELDS_SQL = ", ".join(
    f"(before_json ->> '{name}')::{dtype}" for name, dtype in USER_ATTRIBUTES.items()
)

USERS_AS_OF_SQL = f"""
WITH undone AS (
    SELECT (pk_json ->> 'user_id')::BIGINT AS user_id, before_json, audit_id FROM audit_archive
    WHERE table_schema = 'core' AND table_name = 'dim_user' AND happened_at > '{LAST_YEAR_END}'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY happened_at, audit_id) = 1)
SELECT {_USER_COLUMNS_SQL}, NULL::BIGINT AS source_audit_id FROM dim_user ANTI JOIN undone USING (user_id)
UNION ALL SELECT user_id, {_BEFORE_IMAGE_FIELDS_SQL}, audit_id FROM undone WHERE before_json IS NOT NULL
"""


def audit_column_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user edits by editor and column, including how often values are set to null."""
    existing_users, feed = read_tables(spark, data_dir, DIM_USER, USER_CHANGES)
    return people.summarize_edit_activity(
        changes.replay_changes(existing_users, feed, DIM_USER.key, _ATTRIBUTES)
    )


AUDIT_COLUMN_ACTIVITY_SQL = f"""
WITH {_REPLAYED_CHANGES_CTE}
SELECT changed_by, column_name, count(*) AS edits, count(DISTINCT user_id) AS users,
    count(*) FILTER ((new ->> column_name) IS NULL) AS set_to_null, max(changed_at) AS last_edit_at
FROM replayed, unnest({_ATTRIBUTES}) AS t(column_name)
WHERE old IS NOT NULL AND new IS NOT NULL
    AND (old ->> column_name) IS DISTINCT FROM (new ->> column_name)
GROUP BY ALL
"""


def user_directory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the user directory to a new scratch path and return the exported rows."""
    return users.export_directory(
        read(spark, data_dir, DIM_USER), new_scratch_path(spark, "directory")
    )


USER_DIRECTORY_EXPORT_SQL = """
SELECT user_id, 'EXT' || right('000000000000' || user_id, 12) AS badge_no,
    upper(trim(role, ' ')) AS role_code, left(trim(full_name, ' '), 20) AS short_name,
    '[' || replace(full_name, ']', ']]') || ']' AS quoted_name,
    concat_ws('|', email, phone) AS contact, full_name || chr(10) || email AS mail_label,
    coalesce(phone, 'unknown') AS phone_or_default
FROM dim_user
"""


def unknown_card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown card numbers in staging to registered cards."""
    return people.match_unknown_cards(
        *read_tables(spark, data_dir, PUNCH_RAW, DIM_USER)
    )


UNKNOWN_CARD_MATCHES_SQL = """
WITH misread AS (
    SELECT user_external_ref, upper(trim(user_external_ref, ' ')) AS a, count(*) AS row_count
    FROM punch_raw ANTI JOIN dim_user ON external_ref = user_external_ref GROUP BY ALL),
cards AS (SELECT user_id, upper(trim(external_ref, ' ')) AS b FROM dim_user),
near AS (
    -- levenshtein counts bytes, up to four per code point, so it can only narrow the search.
    SELECT user_external_ref, user_id, (a <> b)::INT AS distance
    FROM misread, cards
    WHERE CASE WHEN levenshtein(a, b) <= 4 THEN list_bool_or([
        a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])
        FOR i IN range(length(a) + 1)]) END)
SELECT user_external_ref, row_count, count(user_id) AS candidates,
    first(user_id ORDER BY distance, user_id) AS user_id, min(distance) AS distance
FROM misread LEFT JOIN near USING (user_external_ref) GROUP BY ALL
"""


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into connected components linked by shared emails or phone numbers."""
    return people.cluster_users_by_contact(read(spark, data_dir, DIM_USER))


DUPLICATE_PERSON_CLUSTERS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT user_id, 'e' || nullif(lower(trim(email, ' ')), '') AS contact FROM dim_user
    UNION ALL SELECT user_id, 'p' || nullif(trim(phone, ' '), '') FROM dim_user),
links AS (
    SELECT a.user_id AS one, b.user_id AS other FROM contacts a JOIN contacts b USING (contact)),
reach AS (
    SELECT user_id, user_id AS member FROM dim_user
    UNION SELECT user_id, other FROM reach JOIN links ON one = member)
SELECT user_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY user_id
"""


def fuzzy_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored pairs of likely duplicate user records and their clusters."""
    return match_people(*read_tables(spark, data_dir, DIM_USER, DIM_STUDENT_SCD2))

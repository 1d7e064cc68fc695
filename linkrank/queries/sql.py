"""Common table expressions (CTEs) shared by the ``*_SQL`` statements."""

EDGES = "edges AS (SELECT * FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL)"
VERTICES = "vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"
ALL_PAGES = "vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM web_nodes)"
HOSTS = "hosts AS (SELECT DISTINCT id, host FROM web_nodes WHERE host IS NOT NULL)"

DEGREES = """degrees AS (
    SELECT id, coalesce(out_degree, 0) AS out_degree, coalesce(in_degree, 0) AS in_degree
    FROM vertices
    LEFT JOIN (SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src) USING (id)
    LEFT JOIN (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst) USING (id))"""

VECTORS = """vectors AS (
    SELECT vector_name, id, sum(value) AS value FROM vector_entries
    WHERE id IS NOT NULL AND isfinite(value) GROUP BY ALL)"""

SCORES = f"""{VECTORS},
old_scores AS (SELECT id, value FROM vectors WHERE vector_name = 'score_old'),
new_scores AS (SELECT id, value FROM vectors WHERE vector_name = 'score_new')"""

MATRIX = "matrix AS (SELECT * FROM matrix_entries WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight))"

CHANGES = """changes AS (
    SELECT DISTINCT * FROM link_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL AND op IN ('add', 'remove'))"""

LATEST_CHANGES = f"""{CHANGES},
latest AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

CHANGED_EDGES = f"""{LATEST_CHANGES},
changed_edges AS (
    SELECT * FROM edges ANTI JOIN latest USING (src, dst)
    UNION ALL SELECT src, dst, weight, changed_at FROM latest WHERE op = 'add')"""

TAB_FIELDS = (
    "list_transform(string_split(value, chr(9)), lambda field: trim(field, ' '))"
)
SPACE_FIELDS = "list_filter(string_split(replace(value, chr(9), ' '), ' '), lambda field: field <> '')"

LABEL_EDGES = """edges AS (
    SELECT file_name, fields[1] AS src, fields[2] AS dst
    FROM (SELECT file_name, string_split(value, chr(9)) AS fields FROM label_lines)
    WHERE fields[1] <> '' AND fields[2] <> '')"""


def integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS BIGINT) END"


def parsed_edges_cte(fields_expr: str) -> str:
    return f"""edges AS MATERIALIZED (
    SELECT {integer("fields[1]")} AS src, {integer("fields[2]")} AS dst
    FROM (SELECT {fields_expr} AS fields FROM edge_lines) WHERE src IS NOT NULL AND dst IS NOT NULL)"""


TAB_EDGES = parsed_edges_cte(TAB_FIELDS)
SPACE_EDGES = parsed_edges_cte(SPACE_FIELDS)


def ranks(
    name: str = "ranks",
    edges: str = "SELECT 0, src, dst, 1 FROM edges",
    starts: str = "SELECT 0, id, 1 FROM vertices",
    steps: int = 10,
    damping: str = "0.85::DOUBLE",
    leaks: bool = False,
) -> str:
    """Build the PageRank CTEs: ``<name>`` for the final ranks and ``<name>_steps`` for every iteration.

    ``edges`` selects (lane, src, dst, weight) and ``starts`` selects (lane, id, restart weight), where
    ``lane`` identifies an independent graph. The ``rescaled`` column sums to each graph's vertex count.
    If ``leaks`` is true, dangling mass is dropped instead of redistributed.
    """
    dangling_mass = (
        "0"
        if leaks
        else "sum(CASE WHEN r.dangling THEN r.value ELSE 0 END) OVER (PARTITION BY lane)"
    )
    return f"""{name}_links AS MATERIALIZED (
    SELECT lane, id, dst, weight / sum(weight) OVER (PARTITION BY lane, id) AS share
    FROM ({edges}) AS e(lane, id, dst, weight) WHERE weight > 0),
{name}_steps(step, lane, id, restart, dangling, value) AS MATERIALIZED (
    SELECT 0, lane, id, restart::DOUBLE,
           NOT EXISTS (SELECT 1 FROM {name}_links l WHERE l.lane = s.lane AND l.id = s.id), restart::DOUBLE
    FROM ({starts}) AS s(lane, id, restart)
    UNION ALL
    SELECT r.step + 1, lane, id, r.restart, r.dangling,
           {damping} * coalesce(inflow, 0) + r.restart
           * (1 - {damping} + {damping} * {dangling_mass} / greatest(sum(r.restart) OVER (PARTITION BY lane), 1e-9))
    FROM {name}_steps r LEFT JOIN (
        SELECT lane, dst AS id, sum(value * share) AS inflow
        FROM {name}_steps JOIN {name}_links USING (lane, id) GROUP BY lane, dst) USING (lane, id)
    WHERE r.step < {steps}),
{name} AS (
    SELECT lane, id, value, value / avg(value) OVER (PARTITION BY lane) AS rescaled
    FROM {name}_steps WHERE step = {steps})"""


WEB_RANKS = f"{EDGES}, {VERTICES}, {ranks()}"


def aligned_vectors_cte(left: str, right: str) -> str:
    return f"""aligned AS (
    SELECT coalesce(x.value, 0) AS a, coalesce(y.value, 0) AS b FROM {left} x FULL JOIN {right} y USING (id))"""


def error_metrics_cte(name_a: str, name_b: str) -> str:
    return f"""errors AS (FROM (
    SELECT coalesce(max(abs(a - b)), 0) AS "Infinity Error",
           coalesce(sqrt(sum((a - b) ** 2)), 0) AS "Euclidean Error",
           "Infinity Error" / nullif(max(abs(a)), 0) AS "Infinity Error Relative to {name_a}",
           "Euclidean Error" / nullif(sqrt(sum(a * a)), 0) AS "Euclidean Error Relative to {name_a}",
           "Infinity Error" / nullif(max(abs(b)), 0) AS "Infinity Error Relative to {name_b}",
           "Euclidean Error" / nullif(sqrt(sum(b * b)), 0) AS "Euclidean Error Relative to {name_b}"
    FROM aligned) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*))))"""

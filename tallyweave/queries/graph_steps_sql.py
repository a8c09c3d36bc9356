"""DuckDB reference SQL for the individual steps of the component jobs."""

from tallyweave.queries.inputs_sql import (
    DECLARED_LABELS,
    DEFAULTED_LABELS,
    OWN_LABELS,
    TEXT_GRAPH,
    propagated_labels_cte,
)

_NEIGHBORS = "coalesce(array_to_string(neighbors, ','), '') AS neighbors"

READ_ADJACENCY = f"WITH {TEXT_GRAPH} SELECT vertex_id, {_NEIGHBORS} FROM adjacency"

STAGE_TABLE = (
    f"WITH {TEXT_GRAPH} SELECT line_id, vertex_id, {_NEIGHBORS} FROM adjacency"
)

HEAD_TAIL = f"""
WITH {TEXT_GRAPH}
SELECT line_id, ids[1] AS head,
       coalesce(array_to_string([coalesce(x::VARCHAR, '?') FOR x IN ids[2:]], ','), '') AS tail
FROM line_ids"""

TO_EDGES = f"WITH {TEXT_GRAPH} SELECT * FROM listed"

SEED_LABELS = f"WITH {TEXT_GRAPH} {DECLARED_LABELS}"

COMPLETE_VERTICES = f"WITH {TEXT_GRAPH} {DEFAULTED_LABELS}"

LABEL_CANDIDATES = f"{SEED_LABELS} UNION ALL SELECT dst, src FROM edges"

MIN_LABELS = f"WITH {TEXT_GRAPH}, {propagated_labels_cte(1, DECLARED_LABELS)} SELECT * FROM labels"

EDGE_TRIPLETS = f"""
WITH {TEXT_GRAPH}, labels AS ({DEFAULTED_LABELS})
SELECT src, dst, a.label AS src_label, b.label AS dst_label
FROM edges JOIN labels a ON a.vertex_id = src JOIN labels b ON b.vertex_id = dst"""

IMPROVING_MESSAGES = f"""
SELECT dst AS vertex_id, src_label AS label FROM ({EDGE_TRIPLETS}) WHERE src_label < dst_label"""

MERGE_LABEL = (
    f"SELECT src, dst, least(src_label, dst_label) AS label FROM ({EDGE_TRIPLETS})"
)

FIXED_ROUND_LABELS = f"WITH {TEXT_GRAPH}, {propagated_labels_cte(5, DECLARED_LABELS)} SELECT * FROM labels"

CONNECTED_COMPONENTS_EARLY_STOP = f"""
WITH {TEXT_GRAPH}, {propagated_labels_cte(5, DEFAULTED_LABELS)} SELECT * FROM labels"""

COMPONENT_SIZES = (
    f"SELECT label, count(*) AS size FROM ({FIXED_ROUND_LABELS}) GROUP BY label"
)

ATTACH_LABELS = f"""
WITH {TEXT_GRAPH}, {propagated_labels_cte(5, DECLARED_LABELS)}
SELECT vertex_id, line_id, {_NEIGHBORS}, label FROM adjacency JOIN labels USING (vertex_id)"""

PROPAGATE = f"""
WITH {TEXT_GRAPH}, {propagated_labels_cte(5, OWN_LABELS, best="max")}
SELECT vertex_id, label AS greatest_id FROM labels"""

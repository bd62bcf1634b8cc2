"""Reference SQL (DuckDB dialect) stating what the reports return, for testing.

Each constant is a standalone query over the raw tables registered as views under their
names (`relation_type_lines`, `dump_lines`, `vector_lines`, `pair_dataset`). They repeat
the parsing rules in plain SQL, independently of the Spark code, so a test can compare
the two implementations row for row.
"""

from __future__ import annotations

from lexrel.constants import KEPT_NODE_TYPES, KEPT_RELATION_IDS, KEPT_RELATIONS, MODELLED_RELATIONS, NODE_TYPES, PROFILED_RELATIONS, column_name

_INT = "'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_NODE = r"""'(?s)^eid=([0-9]+)\|n="(.+)"\|t=(-?[0-9]+)\|w=(-?[0-9]+)'"""
_KEPT_REL = ", ".join(str(i) for i in KEPT_RELATION_IDS)
_KEPT_NODE = ", ".join(str(i) for i in KEPT_NODE_TYPES)
_NODE_TYPE_ROWS = ", ".join(f"({i}, '{n}')" for i, n in NODE_TYPES)
_KEPT_REL_ROWS = ", ".join(f"({i}, '{n}')" for i, n in KEPT_RELATIONS)


def _clean(piece: str) -> str:
    """Drop a `key=` prefix, one trailing then one leading quote, then outer whitespace."""
    x = f"regexp_replace({piece}, '^[^=]*=', '')"
    x = f"""regexp_replace({x}, '"$', '')"""
    x = f"""regexp_replace({x}, '^"', '')"""
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


_PARSE = f"""
rt_raw AS (
  SELECT line_no, len(string_split(value, '|')) AS n,
         {_clean("string_split(value, '|')[1]")} AS c1, {_clean("string_split(value, '|')[2]")} AS c2,
         {_clean("string_split(value, '|')[3]")} AS c3, {_clean("string_split(value, '|')[4]")} AS c4
  FROM relation_type_lines WHERE starts_with(value, 'rtid=')
),
rt AS (
  SELECT line_no, TRY_CAST(c1 AS INTEGER) AS id, c2 AS name, c3 AS extended_name, c4 AS info FROM rt_raw
  WHERE n >= 4 AND regexp_matches(c1, {_INT}) AND TRY_CAST(c1 AS INTEGER) IS NOT NULL
),
nodes_raw AS (
  SELECT line_no, TRY_CAST(regexp_extract(value, {_NODE}, 1) AS BIGINT) AS id,
         regexp_extract(value, {_NODE}, 2) AS name,
         TRY_CAST(regexp_extract(value, {_NODE}, 3) AS INTEGER) AS type,
         TRY_CAST(regexp_extract(value, {_NODE}, 4) AS BIGINT) AS w
  FROM dump_lines WHERE starts_with(value, 'eid=') AND regexp_matches(value, {_NODE})
),
nodes AS (
  SELECT line_no, id, name, type, CAST(w AS DOUBLE) AS weight FROM nodes_raw
  WHERE id IS NOT NULL AND type IS NOT NULL AND w IS NOT NULL
),
edges_raw AS (
  SELECT line_no, len(string_split(value, '|')) AS n,
         {_clean("string_split(value, '|')[1]")} AS c1, {_clean("string_split(value, '|')[2]")} AS c2,
         {_clean("string_split(value, '|')[3]")} AS c3, {_clean("string_split(value, '|')[4]")} AS c4,
         {_clean("string_split(value, '|')[5]")} AS c5
  FROM dump_lines WHERE starts_with(value, 'rid=')
),
edges AS (
  SELECT line_no, TRY_CAST(c1 AS BIGINT) AS id, TRY_CAST(c2 AS BIGINT) AS source,
         TRY_CAST(c3 AS BIGINT) AS destination, TRY_CAST(c4 AS INTEGER) AS type, TRY_CAST(c5 AS DOUBLE) AS weight
  FROM edges_raw
  WHERE n >= 5 AND regexp_matches(c1, {_INT}) AND regexp_matches(c2, {_INT}) AND regexp_matches(c3, {_INT})
    AND regexp_matches(c4, {_INT}) AND regexp_matches(c5, {_DEC})
    AND TRY_CAST(c1 AS BIGINT) IS NOT NULL AND TRY_CAST(c2 AS BIGINT) IS NOT NULL
    AND TRY_CAST(c3 AS BIGINT) IS NOT NULL AND TRY_CAST(c4 AS INTEGER) IS NOT NULL
),
vocab AS (
  SELECT line_no, split_part(value, ' ', 1) AS word FROM vector_lines
  WHERE NOT regexp_matches(value, '^[0-9]+ [0-9]+$')
),
vec_raw AS (
  SELECT line_no, value, split_part(value, ' ', 1) AS word, string_split(rtrim(value, ' '), ' ') AS tok
  FROM vector_lines WHERE NOT regexp_matches(value, '^[0-9]+ [0-9]+$')
),
vectors AS (
  SELECT line_no, word, list_transform(tok[2:], lambda t: CAST(t AS DOUBLE)) AS vector FROM vec_raw
  WHERE len(tok) = 301 AND list_bool_and(list_transform(tok[2:], lambda t: regexp_matches(t, {_DEC})))
),
node_types(id, name) AS (VALUES {_NODE_TYPE_ROWS}),
usable AS (
  SELECT * FROM nodes WHERE type IN ({_KEPT_NODE}) AND type IN (SELECT id FROM node_types)
)"""


def _named(cut: str | None, vocabulary: bool) -> str:
    weight = f"AND e.weight > {cut}" if cut is not None else ""
    vocab = "AND name IN (SELECT word FROM vocab)" if vocabulary else ""
    return f"""
named_nodes AS (SELECT * FROM usable WHERE TRUE {vocab}),
named AS (
  SELECT e.line_no, e.id, e.source, s.name AS source_name, e.destination, d.name AS destination_name,
         e.type, r.name AS relation_type_name, e.weight
  FROM edges e JOIN named_nodes s ON e.source = s.id JOIN named_nodes d ON e.destination = d.id
  JOIN rt r ON r.id = e.type
  WHERE e.type IN ({_KEPT_REL}) {weight}
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_NAMED = _with(_PARSE, _named("24", True))

_MATRIX_COLS = ",\n  ".join(
    f"CAST(count(*) FILTER (WHERE relation_type_name = '{n}') AS BIGINT) AS {column_name(n)}" for _, n in KEPT_RELATIONS
)
_MATRIX = f""",
matrix AS (
  SELECT source_name, destination_name,
  {_MATRIX_COLS}
  FROM named GROUP BY source_name, destination_name
)"""

# Typed relation types of the export.
PARSE_RELATION_TYPES_SQL = _with(_PARSE) + " SELECT * FROM rt"
# Typed nodes of the export.
PARSE_NODES_SQL = _with(_PARSE) + " SELECT * FROM nodes"
# Typed edges of the export.
PARSE_EDGES_SQL = _with(_PARSE) + " SELECT * FROM edges"
# Vocabulary: first token of non-header vector lines.
PARSE_VOCABULARY_SQL = _with(_PARSE) + " SELECT * FROM vocab"
# Edges strictly above weight 24.
STRONG_EDGES_SQL = _with(_PARSE) + " SELECT * FROM edges WHERE weight > 24"
# Nodes strictly above weight 50.
HEAVY_NODES_SQL = _with(_PARSE) + " SELECT * FROM nodes WHERE weight > 50"
# Nodes of the kept, known types.
NODES_OF_KEPT_TYPES_SQL = _with(_PARSE) + " SELECT * FROM usable"
# Edges of the 20 kept relation types.
EDGES_OF_SEMANTIC_TYPES_SQL = _with(_PARSE) + f" SELECT * FROM edges WHERE type IN ({_KEPT_REL})"
# Nodes whose type is in the node-type dimension.
KNOWN_TYPE_NODES_SQL = _with(_PARSE) + " SELECT * FROM nodes WHERE type IN (SELECT id FROM node_types)"
# Nodes whose name is a vocabulary word.
IN_VOCABULARY_NODES_SQL = _with(_PARSE) + " SELECT * FROM nodes WHERE name IN (SELECT word FROM vocab)"
# Edges with both endpoint terms.
NAME_ENDPOINTS_SQL = _with(_PARSE) + """
SELECT e.line_no, e.id, e.source, s.name AS source_name, e.destination, d.name AS destination_name, e.type, e.weight
FROM edges e JOIN nodes s ON e.source = s.id JOIN nodes d ON e.destination = d.id"""
# Edges of declared types with the relation name.
NAME_RELATION_TYPES_SQL = _with(_PARSE) + """
SELECT e.line_no, e.id, e.source, e.destination, e.type, r.name AS relation_type_name, e.weight
FROM edges e JOIN rt r ON r.id = e.type"""
# The fully named strong semantic edges.
NAMED_EDGES_SQL = _NAMED + " SELECT * FROM named"
# Pair matrix over the 20 kept relations.
PAIR_RELATION_MATRIX_SQL = _NAMED + _MATRIX + " SELECT * FROM matrix"

_DECLARED = """,
declared AS (SELECT id, arg_min(name, line_no) AS relation_type_name FROM rt GROUP BY id)"""

# Per relation type: declared name, edges, strong edges and weight range.
RELATION_TYPE_EDGE_STATS_SQL = _with(_PARSE) + _DECLARED + """
SELECT e.type, d.relation_type_name, count(*) AS edges, count(*) FILTER (WHERE e.weight > 24) AS strong_edges,
       min(e.weight) AS min_weight, max(e.weight) AS max_weight, avg(e.weight) AS mean_weight
FROM edges e LEFT JOIN declared d ON d.id = e.type GROUP BY e.type, d.relation_type_name"""

# Edge counts of undeclared relation types.
UNDECLARED_RELATION_EDGES_SQL = _with(_PARSE) + f"""
SELECT type, count(*) AS edges, count(*) FILTER (WHERE weight > 24) AS strong_edges, type IN ({_KEPT_REL}) AS kept
FROM edges WHERE type NOT IN (SELECT id FROM rt) GROUP BY type"""

# Declaration status of each kept relation.
KEPT_RELATION_DECLARATIONS_SQL = _with(_PARSE) + _DECLARED + f""",
expected(id, expected_name) AS (VALUES {_KEPT_REL_ROWS})
SELECT x.id, x.expected_name, d.relation_type_name AS declared_name,
       CASE WHEN d.relation_type_name IS NULL THEN 'missing'
            WHEN d.relation_type_name = x.expected_name THEN 'ok' ELSE 'renamed' END AS status
FROM expected x LEFT JOIN declared d ON d.id = x.id"""

# Nodes per node type with vocabulary and multi-word counts.
NODE_TYPE_COUNTS_SQL = _with(_PARSE) + """
SELECT n.type, t.name AS type_name, count(*) AS nodes,
       count(*) FILTER (WHERE n.name IN (SELECT word FROM vocab)) AS in_vocabulary,
       count(*) FILTER (WHERE contains(n.name, ' ')) AS with_space
FROM nodes n LEFT JOIN node_types t ON t.id = n.type GROUP BY n.type, t.name"""

# Terms held by several node ids.
SHARED_TERM_NODES_SQL = _with(_PARSE) + """
SELECT name, count(DISTINCT id) AS ids, list_sort(list_distinct(list(type))) AS types
FROM nodes GROUP BY name HAVING count(DISTINCT id) >= 2"""

# Edges with an undeclared endpoint.
DANGLING_EDGES_SQL = _with(_PARSE) + """
SELECT line_no, id, source, destination, type,
       CASE WHEN source NOT IN (SELECT id FROM nodes) AND destination NOT IN (SELECT id FROM nodes) THEN 'both'
            WHEN source NOT IN (SELECT id FROM nodes) THEN 'source' ELSE 'destination' END AS missing
FROM edges WHERE source NOT IN (SELECT id FROM nodes) OR destination NOT IN (SELECT id FROM nodes)"""

# The 100 most-targeted destination terms.
HUB_TERMS_TOP_K_SQL = _NAMED + """
SELECT CAST(row_number() OVER (ORDER BY edges DESC, destination_name) AS INTEGER) AS rank, destination_name, edges, sources
FROM (SELECT destination_name, count(*) AS edges, count(DISTINCT source_name) AS sources FROM named GROUP BY 1)
ORDER BY edges DESC, destination_name LIMIT 100"""

# Degrees and partners of every named-graph term.
TERM_RELATION_DEGREES_SQL = _NAMED + """,
o AS (SELECT source_name AS term, count(*) AS e, count(DISTINCT destination_name) AS p FROM named GROUP BY 1),
i AS (SELECT destination_name AS term, count(*) AS e, count(DISTINCT source_name) AS p FROM named GROUP BY 1)
SELECT coalesce(o.term, i.term) AS term, coalesce(o.e, 0) AS out_edges, coalesce(i.e, 0) AS in_edges,
       coalesce(o.p, 0) AS out_partners, coalesce(i.p, 0) AS in_partners
FROM o FULL OUTER JOIN i ON o.term = i.term"""

_CANDIDATES = _with(_PARSE, _named("24", False))

# Share of candidate edges whose two terms have vectors, per relation.
VOCABULARY_COVERAGE_SQL = _CANDIDATES + """,
c AS (SELECT relation_type_name, source_name IN (SELECT word FROM vocab) AND destination_name IN (SELECT word FROM vocab) AS ok FROM named)
SELECT relation_type_name, count(*) AS candidate_edges, count(*) FILTER (WHERE ok) AS named_edges,
       count(*) FILTER (WHERE ok) / count(*) AS share
FROM c GROUP BY relation_type_name"""

# Out-of-vocabulary terms touching candidate edges.
OUT_OF_VOCABULARY_TERMS_SQL = _CANDIDATES + """,
n AS (SELECT row_number() OVER () AS rid, * FROM named),
ends AS (
  SELECT rid, source_name AS name FROM n WHERE source_name NOT IN (SELECT word FROM vocab)
  UNION
  SELECT rid, destination_name FROM n WHERE destination_name NOT IN (SELECT word FROM vocab)
),
per_term AS (SELECT name, count(*) AS edges FROM ends GROUP BY name)
SELECT p.name, count(DISTINCT u.id) AS nodes, p.edges
FROM per_term p JOIN usable u ON u.name = p.name GROUP BY p.name, p.edges"""

# Named edges, pairs and r_isa pairs at several weight cuts.
WEIGHT_CUT_SENSITIVITY_SQL = _with(_PARSE, _named(None, True)) + """,
cuts(cut) AS (VALUES (0), (24), (50), (100))
SELECT c.cut,
  (SELECT count(*) FROM named WHERE weight > c.cut) AS named_edges,
  (SELECT count(*) FROM (SELECT DISTINCT source_name, destination_name FROM named WHERE weight > c.cut)) AS pairs,
  (SELECT count(*) FROM (SELECT DISTINCT source_name, destination_name FROM named
                         WHERE weight > c.cut AND relation_type_name = 'r_isa')) AS isa_pairs
FROM cuts c"""

# Binary labels from strong edges above 50, ten relations.
_LABEL_COLS = ",\n  ".join(
    f"CAST(max(CASE WHEN relation_type_name = '{r}' AND weight > 50 THEN 1 ELSE 0 END) AS INTEGER) AS {r}"
    for r in MODELLED_RELATIONS
)
_MODELLED_LIST = ", ".join(f"'{r}'" for r in MODELLED_RELATIONS)
LABEL_PAIRS_BY_WEIGHT_SQL = _with(_PARSE, _named(None, True)) + f"""
SELECT source_name, destination_name,
  {_LABEL_COLS}
FROM named WHERE relation_type_name IN ({_MODELLED_LIST}) GROUP BY source_name, destination_name"""

# Pairs linked both ways.
_ALL_COUNTS = " + ".join(column_name(n) for _, n in KEPT_RELATIONS)
SYMMETRIC_PAIRS_SQL = _NAMED + _MATRIX + f"""
SELECT a.source_name AS term_a, a.destination_name AS term_b,
       CAST({_ALL_COUNTS.replace('r_', 'a.r_')} AS BIGINT) AS forward_edges,
       CAST({_ALL_COUNTS.replace('r_', 'b.r_')} AS BIGINT) AS backward_edges
FROM matrix a JOIN matrix b ON a.source_name = b.destination_name AND a.destination_name = b.source_name
WHERE a.source_name < a.destination_name"""

# Has-part versus reverse holonym agreement.
INVERSE_RELATION_AGREEMENT_SQL = _NAMED + _MATRIX + """
SELECT 'r_has_part' AS relation, 'r_holo' AS inverse, count(*) AS pairs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM matrix b WHERE b.source_name = a.destination_name
                                      AND b.destination_name = a.source_name AND b.r_holo > 0)) AS matched,
       matched / nullif(count(*), 0) AS share
FROM matrix a WHERE r_has_part > 0
UNION ALL
SELECT 'r_holo', 'r_has_part', count(*),
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM matrix b WHERE b.source_name = a.destination_name
                                      AND b.destination_name = a.source_name AND b.r_has_part > 0)),
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM matrix b WHERE b.source_name = a.destination_name
                                      AND b.destination_name = a.source_name AND b.r_has_part > 0)) / nullif(count(*), 0)
FROM matrix a WHERE r_holo > 0"""

# View row counts.
GRAPH_SQL_VIEWS_SQL = _with(_PARSE) + """
SELECT 'relation_types' AS view_name, count(*) AS rows FROM rt
UNION ALL SELECT 'nodes', count(*) FROM nodes
UNION ALL SELECT 'edges', count(*) FROM edges
UNION ALL SELECT 'vocabulary', count(*) FROM vocab"""

# Vector lines rejected by the vector parser.
QUARANTINE_VECTOR_LINES_SQL = _with(_PARSE) + """
SELECT line_no, word, CAST(len(tok) - 1 AS INTEGER) AS numbers, value FROM vec_raw
WHERE line_no NOT IN (SELECT line_no FROM vectors)"""

# Words on several vocabulary lines.
DUPLICATE_VOCABULARY_WORDS_SQL = _with(_PARSE) + """
SELECT v.word, count(*) AS lines, count(x.line_no) AS valid_lines,
       CASE WHEN count(x.line_no) >= 2 THEN count(DISTINCT x.vector) = 1 END AS same_vector,
       min(v.line_no) AS first_line
FROM vocab v LEFT JOIN vectors x ON x.line_no = v.line_no
GROUP BY v.word HAVING count(*) >= 2"""

# Words equal up to case.
CASE_VARIANT_TERMS_SQL = _with(_PARSE) + """
SELECT lower(word) AS folded, count(*) AS variants, list_sort(list(word)) AS words
FROM (SELECT DISTINCT word FROM vocab) GROUP BY lower(word) HAVING count(*) >= 2"""


_EXPORT_KIND = """CASE WHEN regexp_matches(value, '^\\s*$') THEN 'blank' WHEN starts_with(value, '//') THEN 'comment'
  WHEN starts_with(value, 'rtid=') THEN 'relation_type' WHEN starts_with(value, 'eid=') THEN 'node'
  WHEN starts_with(value, 'rid=') THEN 'edge' ELSE 'unknown' END"""
_VECTOR_KIND = """CASE WHEN regexp_matches(value, '^\\s*$') THEN 'blank' WHEN starts_with(value, '//') THEN 'comment'
  WHEN regexp_matches(value, '^[0-9]+ [0-9]+$') THEN 'header' ELSE 'vector' END"""

# Lines and malformed lines per table and record kind.
DUMP_RECORD_KINDS_SQL = _with(_PARSE) + f""",
k AS (
  SELECT 'relation_type_lines' AS table_name, {_EXPORT_KIND} AS kind, line_no,
         starts_with(value, 'rtid=') AND line_no NOT IN (SELECT line_no FROM rt) AS rt_bad,
         FALSE AS other_bad
  FROM relation_type_lines
  UNION ALL
  SELECT 'dump_lines', {_EXPORT_KIND}, line_no, FALSE,
         (starts_with(value, 'eid=') AND line_no NOT IN (SELECT line_no FROM nodes))
         OR (starts_with(value, 'rid=') AND line_no NOT IN (SELECT line_no FROM edges))
  FROM dump_lines
)
SELECT table_name, kind, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'unknown' OR (kind IN ('relation_type', 'node', 'edge') AND (rt_bad OR other_bad))) AS malformed
FROM k GROUP BY ALL
UNION ALL
SELECT 'vector_lines', {_VECTOR_KIND} AS kind, count(*),
       count(*) FILTER (WHERE {_VECTOR_KIND} = 'vector' AND line_no NOT IN (SELECT line_no FROM vectors))
FROM vector_lines GROUP BY ALL"""

# Valid vector lines.
PARSE_WORD_VECTORS_SQL = _with(_PARSE) + " SELECT line_no, word, vector FROM vectors"

# One vector per word: the first valid line, and the number of valid lines.
LOAD_WORD_VECTORS_SQL = _with(_PARSE) + """
SELECT word, min(line_no) AS line_no, arg_min(vector, line_no) AS vector, CAST(count(*) AS INTEGER) AS lines
FROM vectors GROUP BY word"""

# ---------------------------------------------------------------- published pair set

_PROFILED = ", ".join(PROFILED_RELATIONS)
_LONG = ", ".join(f"{{'relation': '{r}', 'value': {r}}}" for r in PROFILED_RELATIONS)
_UNPIVOT = f"(SELECT split, x.relation AS relation, x.value AS value FROM (SELECT split, unnest([{_LONG}]) AS x FROM pair_dataset))"

# Rows and distinct pairs per split.
SPLIT_SIZES_SQL = """
SELECT split, count(*) AS rows, count(DISTINCT (source_name, destination_name)) AS pairs FROM pair_dataset GROUP BY split"""

# Rows per split, relation and raw label value.
LABEL_HISTOGRAM_SQL = f"""
SELECT split, relation, CAST(value AS INTEGER) AS value, count(*) AS rows FROM {_UNPIVOT} GROUP BY ALL"""

# Positive share per split and relation.
LABEL_PREVALENCE_SQL = f"""
SELECT split, relation, count(*) FILTER (WHERE value > 0) AS positive, count(value) AS known,
       count(*) FILTER (WHERE value > 0) / nullif(count(value), 0) AS share
FROM {_UNPIVOT} GROUP BY ALL"""

# Clamped label counts and shares.
PROFILE_PAIR_LABELS_SQL = f"""
SELECT split, relation, label, rows, sum(rows) OVER (PARTITION BY split, relation) AS split_rows,
       rows / sum(rows) OVER (PARTITION BY split, relation) AS share
FROM (SELECT split, relation, CAST(CASE WHEN value > 0 THEN 1 WHEN value IS NOT NULL THEN 0 END AS INTEGER) AS label,
             count(*) AS rows FROM {_UNPIVOT} GROUP BY ALL)"""

_PAIRS_OF = [(a, b) for i, a in enumerate(sorted(PROFILED_RELATIONS)) for b in sorted(PROFILED_RELATIONS)[i:]]
# Rows positive for both relations of each relation pair.
LABEL_COOCCURRENCE_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS relation_a, '{b}' AS relation_b, count(*) FILTER (WHERE {a} > 0 AND {b} > 0) AS rows FROM pair_dataset"
    for a, b in _PAIRS_OF
)

_POSITIVES = " + ".join(f"(CASE WHEN {r} > 0 THEN 1 ELSE 0 END)" for r in PROFILED_RELATIONS)
_ANY_NULL = " OR ".join(f"{r} IS NULL" for r in PROFILED_RELATIONS)
# Number of positive labels per row, per split.
MULTI_LABEL_CARDINALITY_SQL = f"""
SELECT split, CAST({_POSITIVES} AS INTEGER) AS positives, count(*) AS rows, count(*) FILTER (WHERE {_ANY_NULL}) AS with_null
FROM pair_dataset GROUP BY ALL"""

# Pairs in both splits.
TRAIN_TEST_PAIR_LEAKAGE_SQL = f"""
SELECT source_name, destination_name, count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(DISTINCT ({_PROFILED})) = 1 AS same_labels
FROM pair_dataset GROUP BY source_name, destination_name
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0"""

# Pairs on several rows.
DUPLICATE_PAIR_ROWS_SQL = f"""
SELECT source_name, destination_name, count(*) AS rows,
       count(DISTINCT ({_PROFILED}, split)) AS distinct_rows, CAST(count(DISTINCT split) AS INTEGER) AS splits
FROM pair_dataset GROUP BY source_name, destination_name HAVING count(*) >= 2"""

# Hash split of distinct pairs.
SPLIT_PAIRS_HASH_SQL = """
SELECT source_name, destination_name, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT source_name, destination_name,
             CAST(('0x' || substr(md5(concat_ws('|', '1', source_name, destination_name)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
      FROM pair_dataset)"""

_MODELLED = ", ".join(MODELLED_RELATIONS)
# Published pairs narrowed to the ten modelled labels.
SELECT_MODELLED_RELATIONS_SQL = f"SELECT source_name, destination_name, split, {_MODELLED} FROM pair_dataset"

_CLAMP = ", ".join(f"CAST(CASE WHEN {r} > 0 THEN 1 WHEN {r} IS NOT NULL THEN 0 END AS INTEGER) AS {r}" for r in PROFILED_RELATIONS)
# Published pairs with 0/1 labels.
BINARIZE_LABELS_SQL = f"SELECT source_name, destination_name, {_CLAMP}, split FROM pair_dataset"

_CAST = ", ".join(
    f"CAST(CASE WHEN {r} > 0 THEN 1 WHEN {r} IS NOT NULL THEN 0 END AS INTEGER) AS {r}_label" for r in MODELLED_RELATIONS
)
# Published pairs with integer training labels.
CAST_LABELS_SQL = f"SELECT source_name, destination_name, split, {_CAST} FROM pair_dataset"

# The published pairs, as a CSV round trip must return them.
PAIR_DATASET_CSV_ROUND_TRIP_SQL = f"SELECT source_name, destination_name, {_PROFILED}, split FROM pair_dataset"

# Report name -> reference SQL.
_BUILT_CLAMP = ", ".join(f"CASE WHEN {r} > 0 THEN 1 WHEN {r} IS NOT NULL THEN 0 END AS {r}" for r in PROFILED_RELATIONS)
_PUBLISHED_CLAMP = ", ".join(
    f"max(CASE WHEN {r} > 0 THEN 1 WHEN {r} IS NOT NULL THEN 0 END) AS {r}" for r in PROFILED_RELATIONS
)
_BOTH_SIDES = ", ".join(f"b.{r} AS b_{r}, p.{r} AS p_{r}" for r in PROFILED_RELATIONS)
_SIDE_BY_SIDE = ", ".join(f"{{'relation': '{r}', 'built': b_{r}, 'published': p_{r}}}" for r in PROFILED_RELATIONS)
# The pair set built from the export against the published one, per relation: each side
# reduced to one row per pair (positive when any row counts an edge), then joined full outer.
PUBLISHED_VS_BUILT_PAIRS_SQL = _NAMED + _MATRIX + f""",
b AS (SELECT source_name, destination_name, 1 AS here, {_BUILT_CLAMP} FROM matrix),
p AS (SELECT source_name, destination_name, 1 AS here, {_PUBLISHED_CLAMP} FROM pair_dataset GROUP BY 1, 2),
j AS (
  SELECT b.here IS NOT NULL AS in_b, p.here IS NOT NULL AS in_p, {_BOTH_SIDES}
  FROM b FULL OUTER JOIN p ON b.source_name = p.source_name AND b.destination_name = p.destination_name
),
l AS (SELECT in_b, in_p, x.relation AS relation, x.built AS bl, x.published AS pl FROM (SELECT in_b, in_p, unnest([{_SIDE_BY_SIDE}]) AS x FROM j)),
c AS (
  SELECT relation,
    count(*) FILTER (WHERE in_b AND in_p) AS pairs_both,
    count(*) FILTER (WHERE in_b AND NOT in_p) AS pairs_built_only,
    count(*) FILTER (WHERE in_p AND NOT in_b) AS pairs_published_only,
    count(*) FILTER (WHERE in_b AND bl = 1) AS built_positive,
    count(*) FILTER (WHERE in_p AND pl = 1) AS published_positive,
    count(*) FILTER (WHERE in_b AND in_p AND bl = 1 AND pl = 1) AS both_positive,
    count(*) FILTER (WHERE in_b AND in_p AND bl = 0 AND pl = 0) AS both_negative,
    count(*) FILTER (WHERE in_b AND in_p AND bl = 1 AND pl = 0) AS built_positive_published_negative,
    count(*) FILTER (WHERE in_b AND in_p AND bl = 0 AND pl = 1) AS built_negative_published_positive,
    count(*) FILTER (WHERE in_b AND in_p AND (bl IS NULL OR pl IS NULL)) AS unknown
  FROM l GROUP BY relation
)
SELECT *, (both_positive + both_negative) / nullif(pairs_both - unknown, 0) AS agreement FROM c"""

REFERENCE_SQL: dict[str, str] = {
    "published_vs_built_pairs": PUBLISHED_VS_BUILT_PAIRS_SQL,
    "parse_relation_types": PARSE_RELATION_TYPES_SQL,
    "parse_nodes": PARSE_NODES_SQL,
    "parse_edges": PARSE_EDGES_SQL,
    "parse_vocabulary": PARSE_VOCABULARY_SQL,
    "strong_edges": STRONG_EDGES_SQL,
    "heavy_nodes": HEAVY_NODES_SQL,
    "nodes_of_kept_types": NODES_OF_KEPT_TYPES_SQL,
    "edges_of_semantic_types": EDGES_OF_SEMANTIC_TYPES_SQL,
    "known_type_nodes": KNOWN_TYPE_NODES_SQL,
    "in_vocabulary_nodes": IN_VOCABULARY_NODES_SQL,
    "name_endpoints": NAME_ENDPOINTS_SQL,
    "name_relation_types": NAME_RELATION_TYPES_SQL,
    "named_edges": NAMED_EDGES_SQL,
    "pair_relation_matrix": PAIR_RELATION_MATRIX_SQL,
    "relation_type_edge_stats": RELATION_TYPE_EDGE_STATS_SQL,
    "undeclared_relation_edges": UNDECLARED_RELATION_EDGES_SQL,
    "kept_relation_declarations": KEPT_RELATION_DECLARATIONS_SQL,
    "node_type_counts": NODE_TYPE_COUNTS_SQL,
    "shared_term_nodes": SHARED_TERM_NODES_SQL,
    "dangling_edges": DANGLING_EDGES_SQL,
    "hub_terms_top_k": HUB_TERMS_TOP_K_SQL,
    "term_relation_degrees": TERM_RELATION_DEGREES_SQL,
    "vocabulary_coverage": VOCABULARY_COVERAGE_SQL,
    "out_of_vocabulary_terms": OUT_OF_VOCABULARY_TERMS_SQL,
    "weight_cut_sensitivity": WEIGHT_CUT_SENSITIVITY_SQL,
    "label_pairs_by_weight": LABEL_PAIRS_BY_WEIGHT_SQL,
    "symmetric_pairs": SYMMETRIC_PAIRS_SQL,
    "inverse_relation_agreement": INVERSE_RELATION_AGREEMENT_SQL,
    "graph_sql_views": GRAPH_SQL_VIEWS_SQL,
    "duplicate_vocabulary_words": DUPLICATE_VOCABULARY_WORDS_SQL,
    "case_variant_terms": CASE_VARIANT_TERMS_SQL,
    "dump_record_kinds": DUMP_RECORD_KINDS_SQL,
    "parse_word_vectors": PARSE_WORD_VECTORS_SQL,
    "load_word_vectors": LOAD_WORD_VECTORS_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "label_histogram": LABEL_HISTOGRAM_SQL,
    "label_prevalence": LABEL_PREVALENCE_SQL,
    "profile_pair_labels": PROFILE_PAIR_LABELS_SQL,
    "label_cooccurrence": LABEL_COOCCURRENCE_SQL,
    "multi_label_cardinality": MULTI_LABEL_CARDINALITY_SQL,
    "train_test_pair_leakage": TRAIN_TEST_PAIR_LEAKAGE_SQL,
    "duplicate_pair_rows": DUPLICATE_PAIR_ROWS_SQL,
    "split_pairs_hash": SPLIT_PAIRS_HASH_SQL,
    "select_modelled_relations": SELECT_MODELLED_RELATIONS_SQL,
    "binarize_labels": BINARIZE_LABELS_SQL,
    "cast_labels": CAST_LABELS_SQL,
    "pair_dataset_csv_round_trip": PAIR_DATASET_CSV_ROUND_TRIP_SQL,
}

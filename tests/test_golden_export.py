"""A small hand-written export with one line per rule, parsed and filtered end to end."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lexrel.operators import graph
from lexrel.plans import jobs
from lexrel.sources import export, word_vectors

# Made-up export lines for the test: relation types, nodes and edges, each edge
# exercising one filtering rule.
EXPORT = [
    '// eid=99|n="commented out"|t=1|w=1',
    'rtid=6|name="r_isa"|nom_etendu="générique"|info=" is a kind of "',
    'rtid=9|name="r_has_part"|nom_etendu="partie"|info=""',
    'rtid=15|name="r_lieu"|nom_etendu="lieu"|info="found in | typical place"',
    'rtid=0|name="r_other"|nom_etendu="autre"|info="not semantic"',
    "",
    'eid=1|n="chat"|t=1|w=120',
    'eid=2|n="animal"|t=1|w=300',
    'eid=3|n="queue"|t=1|w=50',
    'eid=4|n="maison"|t=1|w=80|nf="ignored"',
    'eid=5|n="chat"|t=777|w=10',
    'eid=6|n="pomme de terre"|t=1|w=70',
    'eid=7|n="été"|t=8|w=60',
    'eid=8|n="a|b"|t=1|w=-5',
    "rid=1|n1=1|n2=2|t=6|w=100",
    "rid=2|n1=5|n2=2|t=6|w=60",
    "rid=3|n1=1|n2=3|t=9|w=25",
    "rid=4|n1=1|n2=4|t=15|w=50",
    "rid=5|n1=1|n2=4|t=9|w=24",
    "rid=6|n1=2|n2=1|t=6|w=-30",
    "rid=7|n1=6|n2=4|t=15|w=90",
    "rid=8|n1=7|n2=4|t=15|w=90",
    "rid=9|n1=1|n2=2|t=0|w=200",
    "rid=10|n1=1|n2=404|t=6|w=90",
    "rid=11|n1=2|n2=3|t=9|w=51",
    "rid=12|n1=1|n2=4|t=13|w=90",
]

# Made-up word vectors (3 dimensions) with a header and a capitalised twin.
VECTORS = [
    "6 3",
    "chat 1.0 0.0 0.5",
    "animal 0.9 0.1 0.4",
    "queue 0.2 0.8 -0.1",
    "maison -0.7 0.3 0.0",
    "été -0.2 -0.9 0.6",
    "Chat 0.4 0.4 0.4",
]

# Lines that each break one rule and must be rejected.
MALFORMED = ["rid=13|n1=1", "rid=14|n1=x|n2=2|t=6|w=1", 'eid=9|n=""|t=1|w=1', "rid=15|n1=1|n2=2|t=6|w="]


def lines(spark, values):
    """A line table stored as Parquet, read back like a real input table."""
    path = f"{tempfile.mkdtemp(prefix='lexrel-lines-')}/lines"
    spark.createDataFrame(list(enumerate(values, start=1)), "line_no bigint, value string").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture()
def tables(spark):
    ex = lines(spark, EXPORT + MALFORMED)
    return ex, ex, lines(spark, VECTORS)


def test_parsed_counts_and_fields(spark, tables):
    rt_lines, dump, _ = tables
    rt = export.parse_relation_types(rt_lines)
    assert rt.count() == 4
    info = {r.id: r.info for r in rt.collect()}
    assert info[6] == "is a kind of" and info[9] == "" and info[15] == "found in"
    nodes = export.parse_nodes(dump)
    assert nodes.count() == 8
    assert nodes.filter(F.col("id") == 8).first().name == "a|b"
    assert nodes.filter(F.col("id") == 4).first().weight == 80.0
    assert export.parse_edges(dump).count() == 12


def test_malformed_lines_are_quarantined(spark, tables):
    _, dump, _ = tables
    checked = export.checked_export(dump)
    bad = {r.value for r in checked.filter(F.col("reason").isNotNull()).collect()}
    assert bad == set(MALFORMED)
    assert checked.filter(F.col("kind") == "comment").count() == 1
    assert checked.filter(F.col("kind") == "blank").count() == 1


def test_vector_parsing(spark, tables):
    _, _, vec = tables
    parsed = word_vectors.parse_word_vectors(vec, dim=3)
    assert parsed.count() == 6
    assert parsed.filter(F.col("word") == "queue").first().vector == [0.2, 0.8, -0.1]
    short = lines(spark, ["mot 1.0 2.0", "mot 1.0 2.0 3.0 ", "x 1 2 z"])
    assert [r.line_no for r in word_vectors.quarantine_vector_lines(short, dim=3).collect()] == [1, 3]


def parsed(tables, scratch):
    """Relation types, nodes, edges and vocabulary, parsed through written tables."""
    rt_lines, dump, vec = tables
    jobs.write_checked_export(rt_lines, dump, f"{scratch}/export")
    rt, nodes, edges = jobs.read_graph_tables(dump.sparkSession, f"{scratch}/export")
    vocab = jobs.write_checked_vectors(vec, f"{scratch}/vectors", dim=3).select("line_no", "word")
    return rt, nodes, edges, vocab


def test_surviving_edges_and_pair_matrix(spark, tables, scratch):
    rt, nodes, edges, vocab = parsed(tables, scratch)
    named = graph.named_edges(rt, nodes, edges, vocab, graph.node_type_dimension(spark))
    assert sorted(r.id for r in named.collect()) == [1, 2, 3, 4, 11]
    matrix = graph.pair_relation_matrix(named, ["r_has_part", "r_isa", "r_lieu"])
    got = {(r.source_name, r.destination_name): (r.r_has_part, r.r_isa, r.r_lieu) for r in matrix.collect()}
    assert got == {
        ("animal", "queue"): (1, 0, 0),
        ("chat", "animal"): (0, 2, 0),
        ("chat", "maison"): (0, 0, 1),
        ("chat", "queue"): (1, 0, 0),
    }
    assert graph.expand_to_edges(named, ["r_has_part", "r_isa", "r_lieu"]).count() == 5
    strong = graph.named_edges(rt, nodes, edges, vocab, graph.node_type_dimension(spark), cut=50)
    assert {(r.source_name, r.destination_name) for r in strong.collect()} == {("animal", "queue"), ("chat", "animal")}


def test_label_by_weight_keeps_weak_edges_as_zero(spark, tables, scratch):
    rt, nodes, edges, vocab = parsed(tables, scratch)
    named = graph.named_edges(rt, nodes, edges, vocab, graph.node_type_dimension(spark), cut=None)
    labels = graph.label_by_weight(named, ["r_has_part", "r_isa", "r_lieu"], above=50)
    got = {(r.source_name, r.destination_name): (r.r_has_part, r.r_isa, r.r_lieu) for r in labels.collect()}
    # chat->queue has only a weight-25 part edge; chat->maison a 50 (not above) and a 24 edge.
    assert got[("chat", "queue")] == (0, 0, 0)
    assert got[("chat", "maison")] == (0, 0, 0)
    assert got[("animal", "queue")] == (1, 0, 0)
    assert got[("chat", "animal")] == (0, 1, 0)


def test_parsed_tables_equal_direct_parsers(spark, tables, scratch):
    rt_lines, dump, _ = tables
    rt, nodes, edges, _ = parsed(tables, scratch)
    assert sorted(map(tuple, rt.collect())) == sorted(map(tuple, export.parse_relation_types(rt_lines).collect()))
    assert sorted(map(tuple, nodes.collect())) == sorted(map(tuple, export.parse_nodes(dump).collect()))
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, export.parse_edges(dump).collect()))


@pytest.mark.parametrize("line", MALFORMED)
def test_fail_mode_raises_on_each_malformed_line(spark, line):
    one = lines(spark, [line])
    parser = export.parse_edges if line.startswith("rid=") else export.parse_nodes
    assert parser(one, on_error="drop").count() == 0
    with pytest.raises(Exception, match="malformed line"):
        parser(one, on_error="fail").collect()


def test_fail_mode_raises_on_short_vector_line(spark):
    short = lines(spark, ["mot 1.0 2.0"])
    assert word_vectors.parse_word_vectors(short, dim=3).count() == 0
    with pytest.raises(Exception, match="malformed line"):
        word_vectors.parse_word_vectors(short, dim=3, on_error="fail").collect()

"""Fixed vocabularies of the lexical network: node types, relation types and defaults.

The values below must match the published network's identifiers exactly, so they are
stated as plain data in their natural order.
"""

from __future__ import annotations

# Node-type dimension of the network: (id, name), in id order.
NODE_TYPES: list[tuple[int, str]] = [
    (0, "n_generic"),
    (1, "n_term"),
    (2, "n_acception"),
    (3, "n_definition"),
    (4, "n_pos"),
    (5, "n_concept"),
    (6, "n_flpot"),
    (7, "n_hub"),
    (8, "n_chunk"),
    (9, "n_question"),
    (10, "n_relation"),
    (18, "n_data"),
    (36, "n_data_pot"),
    (666, "AKI"),
    (777, "wikipedia"),
]

# Node types whose terms the pair dataset uses.
KEPT_NODE_TYPES: list[int] = [1, 2, 4, 6, 18, 36, 666, 777]

# The 20 semantic relation types the dataset keeps: (id, expected declared name), in id order.
KEPT_RELATIONS: list[tuple[int, str]] = [
    (1, "r_raff_sem"),
    (6, "r_isa"),
    (9, "r_has_part"),
    (10, "r_holo"),
    (13, "r_agent"),
    (14, "r_patient"),
    (15, "r_lieu"),
    (16, "r_instr"),
    (17, "r_carac"),
    (37, "r_telic_role"),
    (38, "r_agentif_role"),
    (41, "r_conseq"),
    (42, "r_causatif"),
    (49, "r_time"),
    (53, "r_make"),
    (54, "r_product_of"),
    (70, "r_processus>agent"),
    (76, "r_processus>patient"),
    (80, "r_processus>instr"),
    (119, "r_but"),
]
# Relation type of "is a kind of".
IS_A = 6
KEPT_RELATION_IDS: list[int] = [rid for rid, _ in KEPT_RELATIONS]

# The ten relations that get a classifier, in output column order.
MODELLED_RELATIONS: list[str] = [
    "r_agent",
    "r_carac",
    "r_causatif",
    "r_conseq",
    "r_has_part",
    "r_holo",
    "r_instr",
    "r_isa",
    "r_lieu",
    "r_patient",
]

# The 17 relations whose labels are profiled, as pair-table column names
# (a `>` in a relation name is written `_` in a column name).
PROFILED_RELATIONS: list[str] = [
    "r_agent",
    "r_agentif_role",
    "r_carac",
    "r_causatif",
    "r_conseq",
    "r_has_part",
    "r_holo",
    "r_instr",
    "r_isa",
    "r_lieu",
    "r_make",
    "r_patient",
    "r_processus_agent",
    "r_processus_patient",
    "r_product_of",
    "r_telic_role",
    "r_time",
]

# Default cuts and split parameters.
EDGE_WEIGHT_CUT = 24
STRONG_LABEL_CUT = 50
HEAVY_NODE_CUT = 50
SPLIT_SEED = 1
TRAIN_PERCENT = 80
VECTOR_DIM = 300
PCA_COMPONENTS = 20

# Learner tags used in prediction column names.
LEARNER_TAGS = ("RF", "DT", "SVC")


def column_name(relation_name: str) -> str:
    """Pair-table column name of a relation: `>` becomes `_`."""
    return relation_name.replace(">", "_")

"""Helpers for building small synthetic corpora from random syllables and edge-case rows."""

import random

from leadlens.llm.tables import SCHEMAS
from tests.support import create_df

SYLLABLES = {
    "north": "ska vik tor und hei mar sten ljo kra bjø".split(),
    "south": "la mo ri ca bel lu ción que do ña".split(),
    "east": "ши ко ва ни дра мо ле ту ск ой".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id size score key draw row kept rule host bucket vector component verdict digest source_no".split()


def generate_text(seed, num_words, language="north"):
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(f"{language}{seed}")
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        token + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for token in tokens
    ).strip()


def with_conflicting_columns(df):
    """Add columns with conflicting or dotted names, which operators must tolerate and ignore."""
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )


def make_corpus_table(spark, table_name, rows):
    """Create a standard corpus table from tuples or dicts, with conflicting columns added."""
    return with_conflicting_columns(create_df(spark, SCHEMAS[table_name], rows))


def reference_connected_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component, using naive set merging."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

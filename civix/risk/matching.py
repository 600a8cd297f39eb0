"""Linking registration records to residents, and resolving identities into clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.functions import text
from civix.functions.session import cut_lineage


def _person_keys(person: DataFrame, address: DataFrame) -> tuple[DataFrame, DataFrame]:
    nino = (person.select("person_id", text.normalised_nino("nino").alias("nino"))
            .where(text.nino_is_valid(F.col("nino"))))
    demo = (person.select("person_id", F.upper(F.trim("surname")).alias("sn"), F.col("dob").cast("date").alias("d"))
            .join(address.select("person_id", text.postcode_key("postcode").alias("pc")), "person_id")
            .where(F.col("sn").isNotNull() & F.col("d").isNotNull() & F.col("pc").isNotNull())
            .distinct())
    return nino, demo


def _unique_candidates(keys: DataFrame, cols: list[str]) -> DataFrame:
    """Keys held by exactly one person, with that person."""
    return (keys.groupBy(*cols).agg(F.count_distinct("person_id").alias("n"), F.min("person_id").alias("person_id"))
            .where(F.col("n") == 1).drop("n"))


def risk_person_match(registrations: DataFrame, person: DataFrame, address: DataFrame) -> DataFrame:
    """Per registration record: the one person it links to and the rule, or NULLs.

    Rule 'nino': a valid NINO held by exactly one person. Otherwise rule
    'demographic': surname, date of birth and postcode held by exactly one person.
    Each rule is one equi-join on a key that is unique on the person side.
    """
    nino, demo = _person_keys(person, address)
    by_nino = _unique_candidates(nino, ["nino"]).withColumnRenamed("person_id", "p_nino")
    by_demo = _unique_candidates(demo, ["sn", "d", "pc"]).withColumnRenamed("person_id", "p_demo")
    rec = registrations.select(
        "record_id",
        # Records without a valid number get a key of their own, which matches nobody and spreads them over all tasks.
        F.when(text.nino_is_valid(F.col("nino")), text.normalised_nino("nino"))
        .otherwise(F.concat(F.lit("#"), F.col("record_id").cast("string"))).alias("nino"),
        F.upper(F.trim("surname")).alias("sn"), F.col("dob").cast("date").alias("d"),
        text.postcode_key("postcode").alias("pc"))
    linked = rec.join(by_nino, "nino", "left").join(by_demo, ["sn", "d", "pc"], "left")
    person_id = F.coalesce("p_nino", "p_demo")
    rule = F.when(F.col("p_nino").isNotNull(), "nino").when(F.col("p_demo").isNotNull(), "demographic")
    return linked.select("record_id", person_id.alias("person_id"), rule.alias("rule"))


def known_ethnicity(matches: DataFrame, registrations: DataFrame) -> DataFrame:
    """(person_id, ethnicity): the latest known ethnicity among the registrations linked to each person.

    ``matches`` comes from ``risk_person_match``. Null and ``Z`` count as not known; people without a known one have no row.
    """
    known = registrations.where(F.col("ethnicity") != "Z").select("record_id", "registered_at", "ethnicity")
    latest = F.max(F.struct("registered_at", "record_id", "ethnicity"))
    return (matches.where(F.col("person_id").isNotNull()).select("record_id", "person_id").join(known, "record_id")
            .groupBy("person_id").agg(latest.alias("latest")).select("person_id", "latest.ethnicity"))


def _label(node_type: str, node_id) -> F.Column:
    # Persons sort before records, so a component's smallest label names its smallest person.
    return F.struct(F.lit(0 if node_type == "person" else 1).alias("t"), node_id.cast("long").alias("id"))


def identity_labels(registrations: DataFrame, person: DataFrame, address: DataFrame) -> DataFrame:
    """(node, label): every person and record, as (t, id) with t 0 or 1, and the smallest member of its component.

    Persons and records are linked by matches and shared valid NINOs.

    Members sharing a NINO are joined to the smallest member of that NINO (a star,
    never all pairs). Components are then found by iterated minimum-label
    propagation over the undirected edges with pointer jumping; every round is
    checkpointed to the shared checkpoint folder, and rounds stop when no label changes.
    """
    persons = person.select(_label("person", F.col("person_id")).alias("node")).distinct()
    records = registrations.select(_label("record", F.col("record_id")).alias("node")).distinct()
    nodes = persons.unionByName(records)
    match = risk_person_match(registrations, person, address).where(F.col("person_id").isNotNull())
    match_edges = match.select(_label("record", F.col("record_id")).alias("a"), _label("person", F.col("person_id")).alias("b"))
    ninos = (person.select(_label("person", F.col("person_id")).alias("node"), text.normalised_nino("nino").alias("k"),
                           text.nino_is_valid(F.col("nino")).alias("ok"))
             .unionByName(registrations.select(_label("record", F.col("record_id")).alias("node"),
                                               text.normalised_nino("nino").alias("k"),
                                               text.nino_is_valid(F.col("nino")).alias("ok")))
             .where(F.col("ok")).select("node", "k"))
    # Persons share NINO edges with persons, records with records: hubs per (kind, NINO).
    ninos = ninos.withColumn("t", F.col("node.t"))
    hubs = ninos.groupBy("t", "k").agg(F.min("node").alias("hub"))
    star_edges = ninos.join(hubs, ["t", "k"]).where(F.col("node") != F.col("hub")).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    edges = match_edges.unionByName(star_edges)
    both = cut_lineage(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())

    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:
        offered = both.join(labels, both["b"] == labels["node"]).select(both["a"].alias("node"), F.col("label"))
        best = (labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")))
        # Pointer jumping: a node also takes its label's label. Labels always name a
        # node of the same component, so this stays exact and long chains need only
        # logarithmically many rounds.
        best = cut_lineage(best)
        targets = best.select(F.col("node").alias("y_node"), F.col("label").alias("y_label"))
        hop = best.join(targets, F.col("label") == F.col("y_node"), "left")
        jumped = hop.select("node", F.least(F.col("label"), F.coalesce(F.col("y_label"), F.col("label"))).alias("label"))
        new_labels = cut_lineage(jumped)
        changed = (new_labels.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels


def resident_clusters(registrations: DataFrame, person: DataFrame, address: DataFrame) -> DataFrame:
    """Every person and record with its cluster, the component of ``identity_labels``, and the cluster's size."""
    labels = identity_labels(registrations, person, address)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.when(F.col("node.t") == 0, "person").otherwise("record").alias("node_type"),
                    F.col("node.id").alias("node_id"), F.col("label.id").alias("cluster_id"),
                    F.col("cluster_size").cast("long")))

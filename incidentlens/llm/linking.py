"""Groups of similar items from bucket keys: star-shaped candidates, verification, components.

All steps are joins and aggregations, so neither links nor groups ever meet in one place. Each
written step also ends the lineage there: a lost executor costs its own tasks only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from incidentlens.session import new_scratch_path

#: Items up to which all pairs of a bucket are compared directly.
SMALL_BUCKET = 8


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table in the shared scratch folder."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_buckets(keyed: DataFrame) -> DataFrame:
    """(key, item, low): items in buckets of at least two, with the smallest item of the bucket."""
    buckets = keyed.groupBy("key").agg(F.min("item").alias("low"), F.max("item").alias("high"))
    return keyed.join(buckets.where("low < high").drop("high"), "key")


def connected_components(links: DataFrame) -> DataFrame:
    """(item, component): the smallest item reachable from each linked item over (a, b) links.

    Alternates two star operations until nothing changes: every item's larger neighbours, then
    its smaller ones, are tied to the smallest neighbour. The number of passes grows with the
    logarithm of the number of links, whatever their shape.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        edges = written(small.select("e.a", F.col("e.low").alias("b")).where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(xxhash64(b, a) as decimal(20)))")).first()
        if now == state:
            return edges.union(edges.select("b", "b").distinct()).toDF("item", "component")
        state = now


def _unsettled(members: DataFrame, components: DataFrame) -> DataFrame:
    """(key, item, component, n) for the buckets, of n rows each, of (key, item) that hold several components."""
    labelled = members.join(components, "item", "left").select("key", "item", F.coalesce("component", "item").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high").select("key", "n")
    return written(labelled.join(mixed, "key"), "unsettled")


def _pairs_in_small_buckets(rows: DataFrame) -> DataFrame:
    """All pairs (a, b) of (key, item, component) rows with the same key and different components."""
    held = rows.groupBy("key").agg(F.collect_list(F.struct("item", "component")).alias("held")).select("held", F.explode("held").alias("x"))
    others = F.filter("held", lambda y: (y["item"] < F.col("x.item")) & (y["component"] != F.col("x.component")))
    return held.select(F.col("x.item").alias("a"), F.explode(others).alias("y")).select("a", F.col("y.item").alias("b"))


def _pairs_by_rare_shingles(items: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """Those pairs (a, b) of (item, component) rows in different components that can be similar at all.

    Two sets with a similarity of t share an element among the first of each, in any order common to
    all sets. How many of them count depends on both sizes, so the larger set looks for smaller ones
    by classes of size. With the rarest first, unrelated items seldom meet, however much text they
    have in common. Members of one component are never paired: of each shingle, those of its largest
    component only meet the others.
    """
    t = min_similarity
    sizes = items.groupBy("component").agg(F.count("*").alias("members"))
    shingles = sets.select("item", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1")
    ranked = shingles.join(shared, "shingle").groupBy("item", "n").agg(F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("ranked"))
    # Shingles that no other item has come first and need no row.
    first = F.expr("n - size(ranked)")
    most = F.greatest(F.lit(0), F.expr(f"n - (n * {t} + 99) div 100 + 1") - first).cast("int")
    rare = ranked.select("item", "n", first.alias("first"), F.posexplode(F.slice("ranked", 1, most)).alias("at", "s")).select("item", "n", (F.col("first") + F.col("at")).alias("place"), "s.shingle")
    rare = rare.join(items.join(sizes, "component"), "item")
    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(1.05))).cast("int")
    possible = lambda place, n, other: (100 + t) * (n - place) >= t * (n + other)
    as_smaller = rare.where(possible(F.col("place"), F.col("n"), F.col("n"))).select("*", size_class(F.col("n")).alias("class"), F.lit(True).alias("smaller"))
    classes = F.sequence(size_class(F.ceil(F.col("n") * t / 100)), size_class(F.col("n")))
    least = F.greatest(F.ceil(F.col("n") * t / 100), F.floor(F.pow(F.lit(1.05), F.col("class"))) - 1)
    as_larger = rare.select("*", F.explode(classes).alias("class")).where(possible(F.col("place"), F.col("n"), least)).withColumn("smaller", F.lit(False))
    rows = as_smaller.union(as_larger)
    main = F.max(F.struct("members", "component")).alias("main")
    keys = rows.groupBy("shingle", "class").agg(F.min("component").alias("low"), F.max("component").alias("high"), main).where("low < high")
    rows = written(rows.join(keys.select("shingle", "class", F.col("main.component").alias("main")), ["shingle", "class"]), "rare-shingles")
    x, y = rows.where("smaller").alias("x"), rows.where("not smaller").alias("y")

    def met(x: DataFrame, y: DataFrame) -> DataFrame:
        same = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") == F.col("y.class")) & (F.col("x.component") != F.col("y.component"))
        in_order = F.struct("x.n", "x.item") < F.struct("y.n", "y.item")
        left_over = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place"))
        enough = (100 * F.col("x.n") >= t * F.col("y.n")) & ((100 + t) * left_over >= t * F.expr("x.n + y.n"))
        return x.join(y, same & in_order & enough).select(F.greatest("x.item", "y.item").alias("a"), F.least("x.item", "y.item").alias("b"))

    return met(x.where("x.component != x.main"), y).union(met(x.where("x.component = x.main"), y.where("y.component != y.main")))


def link_by_stars(members: DataFrame, confirmed: Callable[[DataFrame], DataFrame], sets_of: Callable[[DataFrame], DataFrame], min_similarity: int, small_bucket: int = SMALL_BUCKET) -> DataFrame:
    """(item, component) for the items that share buckets and are confirmed to be similar.

    ``members`` comes from :func:`shared_buckets`. First the smallest item of each bucket is compared
    with the others, which links most groups with few candidates. Buckets whose other items still
    belong to several components get their next item as the new centre, for as long as that links
    more than one in a hundred candidates. What is left apart then is seldom similar. All pairs of
    buckets of up to ``small_bucket`` items are compared, and a join on rare shingles finds the similar
    ones of larger buckets. So no similar pair that shares a bucket is missed.

    ``confirmed`` gets pairs (a, b) and returns those that are truly similar, by at least
    ``min_similarity`` percent of their shingles; ``sets_of`` gets items and returns (item, shingles).
    """
    members = members.where("item != low")
    links = written(confirmed(members.select(F.col("item").alias("a"), F.col("low").alias("b")).distinct()), "links")
    components = connected_components(links)
    unsettled = _unsettled(members.select("key", "item"), components)
    more = lambda found: connected_components(components.select(F.col("item").alias("a"), F.col("component").alias("b")).union(found))
    while not unsettled.isEmpty():
        centres = unsettled.groupBy("key").agg(F.min(F.struct("item", "component")).alias("centre"))
        rows = written(unsettled.join(centres, "key").where("item != centre.item"), "stars")
        pairs = written(rows.where("component != centre.component").select(F.col("item").alias("a"), F.col("centre.item").alias("b")).distinct(), "candidates")
        found = written(confirmed(pairs), "links")
        linked = found.count()
        if linked:
            components = more(found)
        unsettled = _unsettled(rows.select("key", "item"), components)
        if 100 * linked <= pairs.count():
            break
    pairs = _pairs_in_small_buckets(unsettled.where(F.col("n") <= small_bucket))
    large = unsettled.where(F.col("n") > small_bucket).select("item", "component").distinct()
    if not large.isEmpty():
        pairs = pairs.union(_pairs_by_rare_shingles(large, sets_of(large.select("item")), min_similarity))
    found = written(confirmed(pairs.distinct()), "links")
    return components if found.isEmpty() else more(found)

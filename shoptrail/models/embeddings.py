"""Product embeddings learned from view sequences, and nearest-neighbour search for substitutes.

Word2vec keeps the vectors of the whole vocabulary on every machine, which does not scale with a
growing catalogue. Here the embeddings stay in a distributed table: they are randomly initialized,
then repeatedly updated by aggregating the vectors of co-viewed products (Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection", 2019).
"""

from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import sum_columns
from shoptrail.journeys.navigation import view_steps
from shoptrail.operators.checkpoints import materialize, scratch_table
from shoptrail.operators.grids import TILE_COLUMN, BlockGrid
from shoptrail.operators.joins import LookupTable, lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.revisions import VersionedTable

DIMENSIONS = 32
PAIR_KEY = ["product_id", "other_product_id"]

# Number of locality-sensitive hashing (LSH) tables that seed the search, and target group size.
LSH_TABLES = 8
LSH_GROUP_SIZE = 24

# Above this many new neighbours per product, an iteration affects most lists and rewrites them all.
BUSY_SHARE = 0.1


def view_contexts(events: DataFrame) -> DataFrame:
    """Return the co-view weight of each ``product_id`` and ``context`` product pair.

    Consecutive views add a ``weight`` of 1 in both directions; views two steps apart add 0.5.
    """
    pair_cols = ["product_id", "next_product"]
    edges = F.stack(F.lit(2), "product_id", F.lit(1.0), "previous_product", F.lit(0.5))
    return (
        view_steps(events)
        .select(edges.alias("product_id", "weight"), "next_product")
        .filter(F.col("product_id") != F.col("next_product"))
        .groupBy(
            F.least(*pair_cols).alias("product_id"),
            F.greatest(*pair_cols).alias("context"),
        )
        .agg(*sum_columns("weight"))
        .select(_explode_both_directions("product_id", "context"), "weight")
    )


def product_vectors(contexts: DataFrame, num_iterations: int = 3) -> DataFrame:
    """Compute a unit-length ``vector`` for each product in ``view_contexts``.

    High-traffic contexts are down-weighted: best sellers are viewed next to everything and carry
    little information about any one product.
    """
    dims = F.sequence(F.lit(1), F.lit(DIMENSIONS))
    initial_vector = F.transform(
        dims, lambda dim: F.sign(F.xxhash64("product_id", dim)).cast("byte")
    )
    weighted_sums = [
        f"sum(weight / sqrt(traffic) * vector[{dim}])" for dim in range(DIMENSIONS)
    ]
    traffic = F.sum("weight").alias("traffic")
    products = (
        contexts.groupBy("product_id").agg(traffic).withColumn("vector", initial_vector)
    )
    for _ in range(num_iterations):
        context_vectors = products.withColumnRenamed("product_id", "context")
        products = (
            lookup_join(contexts, context_vectors, ["context"], "inner")
            .groupBy("product_id")
            .agg(traffic, F.array(*map(F.expr, weighted_sums)).alias("vector"))
            .withColumn("vector", _l2_normalize("vector"))
            .filter(F.isnotnull("vector"))
        )
    return products.drop("traffic")


def similar_products(events: DataFrame, limit: int = 5, breadth: int = 10) -> DataFrame:
    """Return each product's nearest substitutes by the cosine ``similarity`` of their vectors.

    Each product's list of ``breadth`` neighbours is seeded from LSH candidates and all products
    viewed within two steps of it. NN-Descent then compares each product's neighbours pairwise
    until no list changes (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction
    for Generic Similarity Measures", 2011). Only pairs with a new neighbour are compared, so
    iterations get progressively cheaper. The result is approximate and can miss a few neighbours.
    """
    contexts = materialize(view_contexts(events))
    vectors = LookupTable(product_vectors(contexts), ["product_id"])
    coview_pairs = (
        contexts.filter("product_id < context")
        .select("product_id", "context")
        .toDF(*PAIR_KEY)
    )
    pair_count = (
        coview_pairs.count() + vectors.row_count * LSH_TABLES * LSH_GROUP_SIZE // 2
    )
    search = _NeighbourSearch(
        vectors.table, BlockGrid(events.sparkSession, pair_count), max(limit, breadth)
    )
    graph = scratch_table(
        search.start(coview_pairs.union(_lsh_candidate_pairs(vectors))), "partners"
    )
    while graph.filter("is_new").count() > BUSY_SHARE * vectors.row_count:
        graph = scratch_table(
            search.improve(graph, search.circles(graph, graph)), "partners"
        )
    nearest = search.settle(graph).filter(F.col("position") <= limit)
    return nearest.select("product_id", "position", "other_product_id", "similarity")


class _NeighbourSearch:
    """NN-Descent steps that build a k-NN graph with ``breadth`` neighbours per product."""

    def __init__(self, vectors: DataFrame, grid: BlockGrid, breadth: int) -> None:
        self.grid = grid
        self.breadth = breadth
        self.vectors = grid.keep(vectors, "product_id").hint("merge")

    def start(self, pairs: DataFrame) -> DataFrame:
        return self._best(self._scored(pairs))

    def circles(self, out_edges: DataFrame, in_edges: DataFrame) -> DataFrame:
        """Collect the ``neighbours`` of each product that has new ones (``newcomers``).

        Includes its forward neighbours and up to ``2 * breadth`` reverse neighbours.
        """
        order = [F.desc("similarity"), "product_id"]
        reverse_neighbours = top_n_per_group(
            in_edges, PAIR_KEY[1:], order, 2 * self.breadth
        )
        new_neighbour = F.when(F.col("is_new"), F.col("other_product_id"))
        return (
            out_edges.select(*PAIR_KEY, "is_new")
            .union(reverse_neighbours.select(*reversed(PAIR_KEY), "is_new"))
            .groupBy("product_id")
            .agg(
                F.collect_set("other_product_id").alias("neighbours"),
                F.collect_set(new_neighbour).alias("newcomers"),
            )
            .filter(F.size("newcomers") > 0)
        )

    def improve(self, graph: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
        """Refine ``graph`` by comparing each neighbourhood's new members with all its members.

        Candidates that score below the last entry of a full list are dropped before the shuffle.
        """
        kth_neighbours = graph.filter(F.col("position") == self.breadth)
        thresholds = kth_neighbours.select(
            "product_id", F.col("similarity").alias("bar")
        )
        candidates = (
            self._scored(
                _pairs_within_groups(neighbourhoods, "newcomers", "neighbours")
            )
            .join(
                self.grid.copy(thresholds, "product_id").hint("merge"),
                ["product_id", TILE_COLUMN],
                "left",
            )
            .filter(F.isnull("bar") | (F.col("similarity") >= F.col("bar")))
            .select(*PAIR_KEY, "similarity", "is_new")
        )
        return self._best(
            candidates.union(graph.select(*PAIR_KEY, "similarity", F.lit(False)))
        )

    def settle(self, edges: DataFrame) -> DataFrame:
        """Iterate to convergence, processing only the lists that a new neighbour can affect."""
        graph = VersionedTable(edges, "product_id")
        has_changed = F.bool_or("is_new").over(Window.partitionBy("product_id"))
        while not (new_edges := edges.filter("is_new")).isEmpty():
            endpoints = new_edges.select(F.explode(F.array(*PAIR_KEY)))
            neighbourhoods = materialize(
                self.circles(*[graph.read(endpoints.toDF(key)) for key in PAIR_KEY])
            )
            members = neighbourhoods.select(F.explode("neighbours").alias("product_id"))
            improved = self.improve(graph.read(members), neighbourhoods).withColumn(
                "changed", has_changed
            )
            edges = graph.replace(improved.filter("changed").drop("changed"))
        return graph.read()

    def _scored(self, pairs: DataFrame) -> DataFrame:
        """Score each distinct pair once and emit it in both directions, flagged as new."""
        ordered = pairs.select(F.least(*PAIR_KEY), F.greatest(*PAIR_KEY)).toDF(
            *PAIR_KEY
        )
        renames = {"product_id": "other_product_id", "vector": "other"}
        return (
            self.grid.place(ordered.filter("product_id != other_product_id"), *PAIR_KEY)
            .distinct()
            .join(self.vectors, ["product_id", TILE_COLUMN])
            .join(
                self.vectors.withColumnsRenamed(renames),
                ["other_product_id", TILE_COLUMN],
            )
            .withColumn("similarity", F.least(_dot("vector", "other"), F.lit(1.0)))
            .select(
                _explode_both_directions(*PAIR_KEY),
                "similarity",
                F.lit(True).alias("is_new"),
                TILE_COLUMN,
            )
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Keep each product's top neighbours. Duplicates share a ``position`` and are merged."""
        window = Window.partitionBy("product_id").orderBy(
            F.desc("similarity"), "other_product_id"
        )
        return (
            candidates.withColumn("position", F.dense_rank().over(window))
            .filter(F.col("position") <= self.breadth)
            .groupBy(*PAIR_KEY, "position")
            .agg(
                F.max("similarity").alias("similarity"),
                F.bool_and("is_new").alias("is_new"),
            )
        )


def _lsh_candidate_pairs(vectors: LookupTable) -> DataFrame:
    """Generate pairs within small buckets, hashed on the signs of random vector components."""
    num_bits = min(DIMENSIONS, (vectors.row_count // LSH_GROUP_SIZE).bit_length())
    sampled_dims = (
        Random(seed).sample(range(DIMENSIONS), num_bits) for seed in range(LSH_TABLES)
    )
    bucket_keys = [
        F.xxhash64(F.lit(table_index), *[F.expr(f"vector[{dim}] > 0") for dim in dims])
        for table_index, dims in enumerate(sampled_dims)
    ]
    bucketed = vectors.table.select(
        "product_id", F.explode(F.array(*bucket_keys)).alias("key")
    )
    split_counts = bucketed.groupBy("key").agg(
        F.ceil(F.count("*") / LSH_GROUP_SIZE).alias("parts")
    )
    groups = (
        lookup_join(bucketed, split_counts, ["key"])
        .groupBy("key", F.pmod(F.xxhash64("key", "product_id"), "parts"))
        .agg(F.collect_list("product_id").alias("members"))
    )
    return _pairs_within_groups(groups, "members", "members")


def _pairs_within_groups(
    groups: DataFrame, anchors_col: str, members_col: str
) -> DataFrame:
    """Emit, once per group, each pair from ``members_col`` with a member in ``anchors_col``."""
    non_anchors = F.array_except(members_col, anchors_col)
    ordered = groups.select(
        anchors_col, F.concat(anchors_col, non_anchors).alias("queue")
    )
    anchors = ordered.select(
        F.posexplode(anchors_col).alias("place", "product_id"), "queue"
    )
    later_members = F.slice("queue", F.col("place") + 2, F.size("queue"))
    return anchors.select(
        "product_id", F.explode(later_members).alias("other_product_id")
    )


def _dot(one: str, other: str) -> Column:
    terms = (f"{one}[{dim}] * {other}[{dim}]" for dim in range(DIMENSIONS))
    return F.expr(" + ".join(["0D", *terms]))


def _l2_normalize(vector: str) -> Column:
    """Scale the vector to unit length in single precision; return null for a zero vector."""

    def normalize(squared_norm: Column) -> Column:
        values = F.transform(vector, lambda x: (x / F.sqrt(squared_norm)).cast("float"))
        return F.when(squared_norm > 0, values)

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, normalize)


def _explode_both_directions(one: str, other: str) -> Column:
    """Return a generator expression that emits the two columns in original and swapped order."""
    return F.explode(F.create_map(one, other, other, one)).alias(one, other)

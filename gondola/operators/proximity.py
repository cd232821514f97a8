"""Exact distance joins that use an adaptive grid to stay efficient in dense areas.

A fixed grid would pair every probe (query point) in a city with every place in it. Instead, cells that exceed
their capacity are subdivided recursively, and bounding boxes are used to prune the cells that cannot affect a
probe's result. Pairwise distances are computed only within the remaining leaf cells.

Probes and places have double ``latitude`` and ``longitude`` columns, and places may be grouped by the ``per``
columns. Each distinct probe is evaluated once, and callers join the results back on position. Distances are
great-circle distances in whole metres.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from gondola.functions.geo import to_cartesian, great_circle_distance_m
from gondola.operators.execution import materialize, union_all
from gondola.operators.graph import connected_components
from gondola.operators.joins import lookup_join
from gondola.operators.ranking import top_n_per_key

POSITION_COLUMNS = ("latitude", "longitude")

# Maximum number of places per group in a cell before it is subdivided.
CELL_CAPACITY = 64

_SPLITS_PER_AXIS = 4
_SMALLEST_CELL_M = 0.001
_PROBE, _PLACE, _LOW, _HIGH = (
    [f"{prefix}_{axis}" for axis in "xyz"]
    for prefix in ("probe", "place", "low", "high")
)

# A cell filter receives each probe's candidate cells, with their ``weight`` and the minimum (``near``) and maximum
# (``far``) distance to their bounding box. It prunes irrelevant cells and adds ``wanted_m``: the distance within
# which a cell's places are returned individually, or null if the cell's aggregate is sufficient.
CellFilter = Callable[[DataFrame], DataFrame]


def _cartesian_columns(names: Sequence[str]) -> dict[str, Column]:
    return dict(zip(names, to_cartesian(*map(col, POSITION_COLUMNS))))


def _grid_coordinates_sql(
    point_columns: Sequence[str], side: float, offsets: Sequence[float] = (0, 0, 0)
) -> str:
    """Build the SQL for a point's grid coordinates after shifting it by ``offsets``, given as fractions of a cell side."""
    return ", ".join(
        f"floor({axis} / {side}D + {offset}D)"
        for axis, offset in zip(point_columns, offsets)
    )


def _cell_id(
    point_columns: Sequence[str], side: float, offsets: Sequence[float] = (0, 0, 0)
) -> Column:
    return expr(f"xxhash64({_grid_coordinates_sql(point_columns, side, offsets)})")


def _aggregate_cells(places: DataFrame, per: Sequence[str], side: float) -> DataFrame:
    """Aggregate places by cell and group at one grid level, returning each cell's ``parent``, weight and bounding box."""
    return places.groupBy("parent", "cell", *per).agg(
        ((F.count("*") > CELL_CAPACITY) & lit(side > _SMALLEST_CELL_M)).alias(
            "is_crowded"
        ),
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(low) for axis, low in zip(_PLACE, _LOW)),
        *(F.max(axis).alias(high) for axis, high in zip(_PLACE, _HIGH)),
    )


def _bounding_box_distances() -> dict[str, Column]:
    """Return the minimum (``near``) and maximum (``far``) distance from the probe to the cell's bounding box."""
    low_deltas, high_deltas = (
        [col(bound) - col(axis) for bound, axis in zip(bounds, _PROBE)]
        for bounds in (_LOW, _HIGH)
    )
    return {
        "near": great_circle_distance_m(
            greatest(low, -high, lit(0.0)) for low, high in zip(low_deltas, high_deltas)
        ),
        "far": great_circle_distance_m(
            greatest(-low, high) for low, high in zip(low_deltas, high_deltas)
        ),
    }


def _search_grid(
    probes: DataFrame,
    places: DataFrame,
    radius_m: int,
    per: Sequence[str],
    cell_filter: CellFilter,
) -> DataFrame:
    """Join each distinct probe to the places and cells within the radius that ``cell_filter`` selects.

    A probe is matched against every group, unless it has the ``per`` columns, which restrict it to its own group.
    Places must have a ``weight``. Rows for individual places include their other columns and ``distance_m``,
    while rows for aggregated cells include only their group and total weight.
    """
    group_keys = [name for name in per if name in probes.columns]
    probe_columns = probes.drop(*per).columns
    place_columns = places.drop(*POSITION_COLUMNS).columns
    probe_coords = _cartesian_columns(_PROBE)
    box_distances = _bounding_box_distances()
    distance = great_circle_distance_m(
        col(place) - col(probe) for place, probe in zip(_PLACE, _PROBE)
    )
    places = materialize(
        places.withColumns(_cartesian_columns(_PLACE)).drop(*POSITION_COLUMNS)
    )

    # The eight cells around a probe cover every point within half a cell side of it.
    side = 2.0 * (radius_m + 1)
    neighbour_cells = array_distinct(
        array(
            *(
                _cell_id(_PROBE, side, offsets)
                for offsets in product((-0.5, 0.5), repeat=3)
            )
        )
    )
    frontier_df = (
        probes.distinct()
        .withColumns(probe_coords)
        .withColumn("parent", explode(neighbour_cells))
    )
    parent_side, results = side, []
    while True:
        gridded_df = places.withColumns(
            {"parent": _cell_id(_PLACE, parent_side), "cell": _cell_id(_PLACE, side)}
        )
        cells_df = lookup_join(
            frontier_df,
            _aggregate_cells(gridded_df, per, side),
            ["parent", *group_keys],
        ).withColumns(box_distances)
        filtered_df = cell_filter(cells_df.where(col("near") <= radius_m))
        visited_df = materialize(
            filtered_df.select(
                *probe_columns, *per, "cell", "is_crowded", "weight", "wanted_m"
            )
        )
        to_expand_df = visited_df.where(col("wanted_m").isNotNull()).drop("weight")
        results.append(
            visited_df.where(col("wanted_m").isNull()).select(
                *probe_columns, *per, "weight"
            )
        )
        # No cell is empty. The left join only stops Spark from using the much larger probe side as the build side.
        results.append(
            to_expand_df.where(~col("is_crowded"))
            .withColumns(probe_coords)
            .join(gridded_df, ["cell", *per], "left")
            .withColumn("distance_m", distance)
            .where(col("distance_m") <= col("wanted_m"))
            .select(*probe_columns, *place_columns, "distance_m")
        )

        next_level_df = to_expand_df.where("is_crowded").select(
            *probe_columns, *per, col("cell").alias("parent")
        )
        if next_level_df.isEmpty():
            return union_all(results)
        frontier_df = next_level_df.withColumns(probe_coords)
        group_keys = per
        parent_side, side = side, side / _SPLITS_PER_AXIS


def find_nearest(
    probes: DataFrame,
    places: DataFrame,
    radius_m: int,
    count: int = 1,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the ``count`` nearest places within the radius of each probe position, overall or ``per`` group.

    Each row has the probe's position, the place's other columns, ``distance_m`` and a 1-based rank, ``place``. Ties
    are broken by lowest ``id``. A probe that has the ``per`` columns is matched only against its own group.
    """
    # Upper bound on the search distance: a single cell already contains enough places within it.
    upper_bound_m = F.min(when(col("weight") >= count, col("far"))).over(
        Window.partitionBy(*POSITION_COLUMNS, *per)
    )

    def prune_cells(cells_df: DataFrame) -> DataFrame:
        return cells_df.withColumn(
            "wanted_m", least(upper_bound_m, lit(radius_m))
        ).where("near <= wanted_m")

    probe_keys_df = probes.select(
        *POSITION_COLUMNS, *(name for name in per if name in probes.columns)
    )
    candidates_df = top_n_per_key(
        places, [*POSITION_COLUMNS, *per], ["id"], count
    ).drop("place")
    matches_df = _search_grid(
        probe_keys_df,
        candidates_df.withColumn("weight", lit(1)),
        radius_m,
        per,
        prune_cells,
    )
    place_matches_df = matches_df.dropna(subset=["distance_m"]).drop("weight")
    return top_n_per_key(
        place_matches_df, [*POSITION_COLUMNS, *per], ["distance_m", "id"], count
    )


def summarize_other_groups_nearby(
    places: DataFrame, radius_m: int, group_column: str
) -> DataFrame:
    """For each distinct position and group, summarize the places from other groups within the radius, if any.

    Returns the counts ``places`` and ``groups`` and the minimum distance ``nearest_m``. A cell that lies entirely
    within the radius but cannot contain the nearest place is counted from its aggregate, without being expanded.
    """
    nearest_upper_bound_m = F.min("far").over(
        Window.partitionBy(*POSITION_COLUMNS, group_column)
    )
    is_count_only = (col("far") <= radius_m) & (col("near") > nearest_upper_bound_m)

    def prune_cells(cells_df: DataFrame) -> DataFrame:
        return cells_df.where(col("other") != col(group_column)).withColumn(
            "wanted_m", when(~is_count_only, radius_m)
        )

    positions_df = places.groupBy(
        *POSITION_COLUMNS, col(group_column).alias("other")
    ).agg(F.count("*").alias("weight"))
    matches_df = _search_grid(
        places.select(*POSITION_COLUMNS, group_column),
        positions_df,
        radius_m,
        ["other"],
        prune_cells,
    )
    return matches_df.groupBy(*POSITION_COLUMNS, group_column).agg(
        F.sum("weight").alias("places"),
        count_distinct("other").alias("groups"),
        F.min("distance_m").alias("nearest_m"),
    )


def cluster_by_distance(places: DataFrame, radius_m: int) -> DataFrame:
    """Add a ``component`` id shared by places that are transitively within the radius of each other. Requires an ``id``.

    Places in the same grid cube, whose diagonal is the radius, are merged into one node without pairwise
    comparison. A single edge is enough to connect two cubes.
    """
    is_within_radius = col("far") <= radius_m
    has_edge = F.max(is_within_radius).over(
        Window.partitionBy(*POSITION_COLUMNS, "target")
    )

    def prune_cells(cells_df: DataFrame) -> DataFrame:
        candidates_df = cells_df.where(col("source") < col("target")).withColumn(
            "wanted_m", when(~has_edge, radius_m)
        )
        return candidates_df.where(is_within_radius | col("wanted_m").isNotNull())

    cube_coords = expr(
        f"array({_grid_coordinates_sql(_PLACE, (radius_m + 0.25) / 3**0.5)})"
    )
    gridded_df = (
        places.withColumns(_cartesian_columns(_PLACE))
        .withColumn("cube", cube_coords)
        .drop(*_PLACE)
    )
    nodes_df = materialize(
        lookup_join(
            gridded_df,
            gridded_df.groupBy("cube").agg(F.min("id").alias("node")),
            ["cube"],
        ).drop("cube")
    )
    sources_df = nodes_df.select(
        *POSITION_COLUMNS, col("node").alias("source")
    ).distinct()
    targets_df = sources_df.withColumnRenamed("source", "target").withColumn(
        "weight", lit(1)
    )
    return connected_components(
        nodes_df,
        _search_grid(sources_df, targets_df, radius_m, ["target"], prune_cells),
    ).drop("node")

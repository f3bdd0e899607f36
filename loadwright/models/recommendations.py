"""Game recommendations using latent-factor collaborative filtering.

The factors are the leading singular vectors of the player-by-game matrix, computed by subspace
iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). Player rows stay
in their partitions. Only a few values per game are shuffled or broadcast, and the catalogue size is checked.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.sources.scratch import Scratch
from loadwright.sources.small import collect_small, create_local_df

MAX_GAMES = 100_000
RECOMMENDATIONS_SCHEMA = "player_id bigint, game_rank int, game_id bigint"
# Each task processes players in batches sized to produce this many player-game scores.
SCORES_PER_BATCH = 1_000_000


class LatentFactors(NamedTuple):
    """Game-by-factor matrices: `evidence` projects plays onto the factors; `liking` maps factors to game scores."""

    evidence: np.ndarray
    liking: np.ndarray


def recommend_games(
    activity: DataFrame, k: int = 10, num_factors: int = 12, iterations: int = 4
) -> DataFrame:
    """Recommend the top `k` unplayed games in `activity` for each player, or all of them if there are fewer."""
    spark = activity.sparkSession
    scratch = Scratch(activity.sparkSession)
    by_player_game = activity.filter(
        "player_id IS NOT NULL AND game_id IS NOT NULL"
    ).groupBy("player_id", "game_id")
    plays = scratch.keep(by_player_game.agg(F.log1p(F.count("*")).alias("weight")))
    catalogue = sorted(
        collect_small(plays.groupBy("game_id").agg(F.sum("weight")), MAX_GAMES, "games")
    )
    if not catalogue:
        return create_local_df(spark, [], RECOMMENDATIONS_SCHEMA)
    game_ids, popularity = map(np.array, zip(*catalogue))
    # Normalise by popularity before factorising and restore it afterwards; smoothing down-weights rare games.
    scale = np.sqrt(popularity + popularity.mean() / 2)
    interactions = scratch.keep(_build_interaction_matrix(plays, game_ids, scale))
    return _recommend_top_unplayed(
        interactions,
        _fit_latent_factors(interactions, scale, num_factors, iterations),
        game_ids,
        k,
    )


def _build_interaction_matrix(
    plays: DataFrame, game_ids: np.ndarray, scale: np.ndarray
) -> DataFrame:
    """Build one sparse matrix row per player, with the catalogue indices of their games and the scaled weights."""
    rows = zip(game_ids.tolist(), range(len(game_ids)), scale.tolist())
    games = create_local_df(
        plays.sparkSession, rows, "game_id bigint, place int, scale double"
    )
    entry = F.struct("place", (F.col("weight") / F.col("scale")).alias("weight"))
    by_player = plays.join(F.broadcast(games), "game_id").groupBy("player_id")
    interactions = by_player.agg(
        F.sort_array(F.collect_list(entry)).alias("plays"),
        F.sqrt(F.sum("weight") + 3).alias("scale"),
    )
    weights = F.transform("plays.weight", lambda weight: weight / F.col("scale"))
    return interactions.select(
        "player_id", F.col("plays.place").alias("places"), weights.alias("weights")
    )


def _fit_latent_factors(
    interactions: DataFrame, scale: np.ndarray, num_factors: int, iterations: int
) -> LatentFactors:
    product = np.random.default_rng(0).normal(
        size=(len(scale), min(len(scale), 4 * num_factors))
    )
    for _ in range(iterations):
        basis = np.linalg.qr(product).Q
        product = _multiply_by_cooccurrence(interactions, basis)
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    eigvals = eigvals[::-1][:num_factors].clip(min=0)
    projection = (basis @ eigvecs)[:, ::-1][:, :num_factors]
    # The leading component only captures popularity, so cap its weight at that of the next component.
    eigvals[0] = eigvals[1] if len(eigvals) > 1 and eigvals[1] > 1e-12 else 1.0
    return LatentFactors(projection, projection * eigvals * scale[:, None])


def _multiply_by_cooccurrence(interactions: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply the weighted game co-occurrence matrix, excluding its diagonal, by `basis`."""
    broadcast_basis = interactions.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(broadcast_basis.value.shape)
        for batch in batches:
            game_idx, weights = (
                batch[name].flatten().to_numpy() for name in ("places", "weights")
            )
            player_idx = batch["places"].value_parent_indices().to_numpy()
            for basis_vector, total in zip(broadcast_basis.value.T, sums.T):
                terms = weights * basis_vector[game_idx]
                total += np.bincount(
                    game_idx,
                    weights * (np.bincount(player_idx, terms)[player_idx] - terms),
                    len(total),
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = interactions.select("places", "weights").mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    broadcast_basis.destroy()
    return totals["value"].to_numpy().reshape(basis.shape)


def _recommend_top_unplayed(
    interactions: DataFrame, factors: LatentFactors, game_ids: np.ndarray, k: int
) -> DataFrame:
    broadcast_model = interactions.sparkSession.sparkContext.broadcast(
        (*factors, game_ids)
    )
    k, chunk_size = min(k, len(game_ids)), max(1, SCORES_PER_BATCH // len(game_ids))

    def recommend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection, game_factors, games = broadcast_model.value
        for players in (
            batch.slice(i, chunk_size)
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            game_idx, weights = (
                players[name].flatten().to_numpy() for name in ("places", "weights")
            )
            matrix = np.zeros((len(players), len(games)))
            matrix[
                np.repeat(np.arange(len(players)), players["places"].value_lengths()),
                game_idx,
            ] = weights
            neg_scores = np.where(
                matrix > 0, np.inf, -(matrix @ projection @ game_factors.T)
            )
            top_idx = np.argpartition(neg_scores, k - 1, axis=1)[:, :k]
            top_idx = np.take_along_axis(
                top_idx,
                np.lexsort((top_idx, np.take_along_axis(neg_scores, top_idx, axis=1))),
                axis=1,
            )
            row, rank = np.nonzero(np.take_along_axis(matrix, top_idx, axis=1) == 0)
            columns = [
                players["player_id"].take(row),
                (rank + 1).astype("int32"),
                games[top_idx[row, rank]],
            ]
            yield pa.record_batch(columns, names=["player_id", "game_rank", "game_id"])

    return interactions.mapInArrow(recommend, RECOMMENDATIONS_SCHEMA)

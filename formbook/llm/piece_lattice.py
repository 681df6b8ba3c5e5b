"""Segment words into SentencePiece ids using a join-built lattice and Viterbi decoding.

The forward pass finds the last piece of the best path to each position in a word, using the states of
the preceding few positions. A second pass backtracks through these pieces. Both are linear in word length.

For a unigram model the best path has the highest total score, with ties going to the longest last
piece, as in SentencePiece. BPE scores are only merge ranks, so summing them would not reproduce the
model's segmentation. The best BPE path applies the earliest merges, with ties going to the leftmost,
and ``merge_forest`` determines from two adjacent pieces whether an edge extends that path.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formbook.llm.expressions import bind, constant_array, find_matches
from formbook.llm.merge_forest import Merge, merge_forest
from formbook.llm.piece_model import PieceModel
from formbook.sources.literal import literal_table

# Chunk size in characters. Words are chunked so that no iteration copies or scans a whole word.
STRETCH = 128

# A step is packed into a long as BPE number * _NUMBER + width * _WIDTH + code. The code is a piece id,
# or _BYTES plus the UTF-8 bytes of an out-of-vocabulary character.
_BYTES = 1 << 32
_WIDTH = 1 << 33
_NUMBER = 1 << 43
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10


class UnigramScoring:
    """Unigram path scoring. The state at a position is the best path's ``score`` and last ``step``."""

    edge_type = "struct<width: int, score: double, step: long>"

    def __init__(self, scores: Mapping[str, float]):
        self.pieces = scores
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY

    def edge(self, piece: str, step: int) -> dict:
        """Build the lattice edge for a piece; an empty piece represents an unknown character."""
        return {
            "width": len(piece) or 1,
            "score": self.pieces.get(piece, self._unknown),
            "step": step,
        }

    def start(self) -> Column:
        """Return the initial Viterbi state."""
        return F.struct(F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("step"))

    def best(self, before: Column, edges: Column) -> Column:
        """Compute a position's state from its edges and the prior states in ``before``, latest first."""

        def extend_path(edge: Column) -> Column:
            score = F.element_at(before, edge.width).score + edge.score
            return F.struct(score.alias("score"), edge.step.alias("step"))

        return F.array_max(F.transform(edges, extend_path))

    def steps(self, states: Column) -> Column:
        """Extract the last step from each state."""
        return states.step


class BpeScoring:
    """BPE path scoring. The state at a position is the best path's last step."""

    edge_type = "struct<back: int, low: long, high: long, step: long>"

    def __init__(self, scores: Mapping[str, float]):
        merges = merge_forest(scores)
        self.pieces = {piece: merges[piece] for piece in scores if piece in merges}
        self._unknown = Merge(0, 1, range(len(merges) + 1))

    def edge(self, piece: str, step: int) -> dict:
        """Build the lattice edge for a piece; an empty piece represents an unknown character."""
        number, lookback, predecessors = self.pieces.get(piece, self._unknown)
        bounds = {
            "low": predecessors.start * _NUMBER,
            "high": predecessors.stop * _NUMBER,
        }
        return {"back": lookback - 1, **bounds, "step": number * _NUMBER + step}

    def start(self) -> Column:
        """Return the initial Viterbi state."""
        return F.lit(0).cast("long")

    def best(self, before: Column, edges: Column) -> Column:
        """Compute a position's state from its edges and the prior states in ``before``, latest first."""

        def extends_best_path(edge: Column) -> Column:
            return (before[edge.back] >= edge.low) & (before[edge.back] < edge.high)

        return F.filter(edges, extends_best_path)[0].step

    def steps(self, states: Column) -> Column:
        """Extract the last step from each state."""
        return states


Scoring = UnigramScoring | BpeScoring


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Replace each non-empty ``word`` with the ``ids`` of its best path; the other columns form the key.

    Every substring up to the maximum piece length is joined to the piece table. The matches are the
    edges of the word's lattice, and the longest match ending at a position represents all that end
    there. Out-of-vocabulary characters use byte fallback. If the input is already partitioned by a
    subset of the key, the edges are never shuffled.
    """
    scores = model.scores()
    is_bpe = all(score == int(score) for score in scores.values())
    scoring = BpeScoring(scores) if is_bpe else UnigramScoring(scores)
    # Small enough to broadcast: one row per vocabulary piece.
    pieces_df = F.broadcast(_piece_table(words.sparkSession, model.ids(), scoring))
    key = words.drop("word").columns
    max_piece_length = max(map(len, scoring.pieces))

    code = F.coalesce("code", _BYTES + F.conv(F.hex("piece"), 16, 10).cast("long"))
    unknown_edge = F.struct(*map(F.lit, scoring.edge("", _WIDTH).values())).cast(
        scoring.edge_type
    )
    edges = F.coalesce(
        "edges", F.array(unknown_edge.withField("step", _WIDTH + F.col("code")))
    )
    return (
        _substrings(words, key, max_piece_length)
        .join(pieces_df.select("piece", "code"), "piece", "left")
        .filter(F.col("code").isNotNull() | (F.col("width") == 1))
        .groupBy(*key, "end")
        .agg(F.max_by(code, "width").alias("code"))
        .join(pieces_df.select("code", "edges"), "code", "left")
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list(F.struct("end", edges.alias("edges")))).alias(
                "lattice"
            )
        )
        .select(
            *key,
            _steps_to_ids(
                _viterbi(F.col("lattice"), scoring, max_piece_length), model.byte_ids()
            ).alias("ids"),
        )
    )


def _substrings(words: DataFrame, key: Sequence[str], max_length: int) -> DataFrame:
    """Return each substring of up to ``max_length`` characters as ``piece``, ``width`` and ``end``."""
    chunk_size = max(STRETCH, max_length)

    def prepend_overlap(chunks: Column) -> Column:
        return F.transform(
            chunks,
            lambda chunk, i: F.concat_ws(
                "", F.right(F.get(chunks, i - 1), F.lit(max_length)), chunk
            ),
        )

    chunks = bind(
        find_matches(F.col("word"), f"(?s).{{1,{chunk_size}}}"), prepend_overlap
    )
    pos, width = F.col("place"), F.col("width")
    first_pos = F.when(F.col("no") == 0, 1).otherwise(max_length + 1)
    return (
        words.select(*key, F.posexplode(chunks).alias("no", "stretch"))
        .withColumn("place", F.explode(F.sequence(first_pos, F.length("stretch"))))
        .withColumn(
            "width", F.explode(F.sequence(F.lit(1), F.least(pos, F.lit(max_length))))
        )
        .withColumn("piece", F.substr("stretch", pos - width + 1, width))
        .select(*key, "piece", "width", (F.col("no") * chunk_size + pos).alias("end"))
    )


def _piece_table(
    spark: SparkSession, ids: Mapping[str, int], scoring: Scoring
) -> DataFrame:
    """Build a lookup table of ``piece``, its id (``code``) and its suffix ``edges``, longest first."""
    edges = {
        piece: scoring.edge(piece, len(piece) * _WIDTH + ids[piece])
        for piece in scoring.pieces
    }
    rows = [
        (
            piece,
            ids[piece],
            [edges[piece[pos:]] for pos in range(len(piece)) if piece[pos:] in edges],
        )
        for piece in edges
    ]
    schema = StructType.fromDDL(
        f"piece string, code long, edges array<{scoring.edge_type}>"
    )
    return literal_table(spark, rows, schema)


def _viterbi(lattice: Column, scoring: Scoring, max_piece_length: int) -> Column:
    """Return the steps of the best path through a lattice."""

    def forward_step(before: Column, pos: Column) -> Column:
        return F.concat(F.array(scoring.best(before, lattice[pos].edges)), before)

    def backtrack(steps: Column) -> Column:
        def backward_step(visited: Column, pos: Column) -> Column:
            width = F.call_function("div", steps[pos] % _NUMBER, F.lit(_WIDTH)).cast(
                "int"
            )
            extended = F.concat(F.array(pos + width), visited)
            return F.when(visited[0] == pos, extended).otherwise(visited)

        visited = _unfold(F.size(lattice), F.lit(0), backward_step, memory=1)
        return F.transform(
            F.array_remove(visited, F.size(lattice)), lambda pos: steps[pos]
        )

    return bind(
        scoring.steps(
            _unfold(F.size(lattice), scoring.start(), forward_step, max_piece_length)
        ),
        backtrack,
    )


def _unfold(
    count: Column, initial: Column, step: Callable[..., Column], memory: int
) -> Column:
    """Fold ``step`` over the positions below ``count``, prepending to an array seeded with ``initial``.

    Prepending copies the array, so each chunk starts a new one from the latest ``memory`` elements.
    ``step`` must not read beyond those.
    """

    def fold_chunk(arrays: Column, start: Column) -> Column:
        positions = F.sequence(start, F.least(start + STRETCH, count) - 1)
        current = F.aggregate(positions, F.slice(arrays[0], 1, memory), step)
        completed = F.slice(arrays[0], memory + 1, STRETCH)
        return F.concat(F.array(current, completed), F.slice(arrays, 2, F.size(arrays)))

    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(STRETCH))
    return F.flatten(F.aggregate(chunk_starts, F.array(F.array(initial)), fold_chunk))


def _steps_to_ids(steps: Column, byte_ids: Sequence[int]) -> Column:
    byte_to_id = constant_array(byte_ids).cast("array<int>")

    def decode_step(step: Column) -> Column:
        code = step % _WIDTH
        hex_bytes = find_matches(F.regexp_replace(F.hex(code), "^1(00){0,3}", ""), "..")
        fallback_ids = F.transform(
            hex_bytes, lambda byte: byte_to_id[F.conv(byte, 16, 10).cast("int")]
        )
        return F.when(code >= _BYTES, fallback_ids).otherwise(F.array(code.cast("int")))

    return F.flatten(F.transform(steps, decode_step))

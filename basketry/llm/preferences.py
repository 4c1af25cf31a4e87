"""Preference training examples from chosen and rejected conversations.

Both conversations of a pair are compared turn by turn.  The turns they share
from the start are rendered once, as the prompt; what follows becomes a chosen
and a rejected completion whose parts say whether they count in the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text around a turn; the role goes between the first two.
OPENING, HEADED, CLOSING = "<|turn|>", "\n", "<|end|>\n"


def _completion(turns: Column) -> Column:
    """Turns as parts of a completion: headers are given, an assistant's words and their end are learned."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(OPENING), t["role"], F.lit(HEADED)).alias("text"), F.lit(False).alias("learned")),
        F.struct(F.concat(t["text"], F.lit(CLOSING)).alias("text"), (t["role"] == "assistant").alias("learned")))))


def preference_examples(turns: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, ``chosen`` and ``rejected``: one row for each pair of conversations.

    ``turns`` has ``pair_id``, ``chosen`` (boolean), ``turn``, ``role`` and
    ``text``, a row per turn.  Turns follow the order of ``turn``; turns equal
    in it are ordered by role and text, and null comes first.  Rows without a
    ``pair_id`` or ``chosen`` belong to no pair and are left out.  A turn is shared
    when role and text are equal, where a null role or text is an empty one.
    A completion is an array of (text, learned): only an assistant's words
    count in the loss.  A side without further turns has an empty completion.
    Repeated rows are repeated turns; other columns are ignored.

    Every text moves once, to the row of its pair, and all comparing and
    rendering happens there.  A pair has to fit in a row, as its example does.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    sides = (turns.where("pair_id is not null and chosen is not null").groupBy("pair_id")
             .agg(*[F.array_sort(F.collect_list(F.when(side, turn))).alias(name)
                    for name, side in (("left", F.col("chosen")), ("right", ~F.col("chosen")))]))
    same = F.zip_with("left", "right", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, False)  # from 1; 0 where one conversation equals the other
    parted = sides.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(F.size("left")).cast("int"))
    prompt = F.transform(F.slice("left", F.lit(1), F.col("shared")), lambda t: F.concat(
        F.lit(OPENING), t["role"], F.lit(HEADED), t["text"], F.lit(CLOSING)))
    rest = {name: F.slice(side, F.col("shared") + 1, F.size(side)) for name, side in (("chosen", "left"), ("rejected", "right"))}
    return parted.select("pair_id", F.array_join(prompt, "").alias("prompt"), *[_completion(r).alias(name) for name, r in rest.items()])

"""Turn trees of replies into training conversations.

Messages name the message they reply to, so a tree of replies has one branch from its root to
each leaf. Branches are found by repeated self-joins: every round doubles the distance over which
a message knows its ancestors, so a branch of n messages takes about log2(n) rounds and no round
holds more rows than there are messages on branches. Branches are ranked by the mean score of
their messages, and each chosen one becomes one conversation.

Control strings inside texts are broken up by a mark, so that no message can fake a turn, and
``unescaped`` restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.stored import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Strings with a meaning to chat models, which must not appear inside a text.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Breaks a control string after its first character. Other ampersands are written as ``&amp;``.
_BREAK = "&;"


def escaped(text: Column) -> Column:
    """The text without control strings; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + _BREAK + control[1:]))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.replace(text, F.lit(_BREAK), F.lit("")), F.lit("&amp;"), F.lit("&"))


def branches(messages: DataFrame) -> DataFrame:
    """Every message of every branch: ``tree``, ``leaf``, ``message`` and ``above`` (its distance
    from the leaf)."""
    links = messages.select("tree", "message", "parent")
    parents = links.select("tree", F.col("parent").alias("message")).where("message is not null").distinct()
    leaves = links.alias("a").join(parents.alias("b"), F.expr("a.tree <=> b.tree and a.message = b.message"), "left_anti")
    found = stored(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above")), "branches")
    hops, distance = stored(links.where("parent is not null"), "hops"), 1
    while not hops.isEmpty():
        further = found.alias("a").join(hops.alias("b"), F.expr("a.tree <=> b.tree and a.message = b.message"))
        found = stored(
            found.union(further.select("a.tree", "a.leaf", "b.parent", F.col("a.above") + distance)), "branches"
        )
        doubled = hops.alias("a").join(hops.alias("b"), F.expr("a.tree <=> b.tree and a.parent = b.message"))
        hops, distance = stored(doubled.select("a.tree", "a.message", "b.parent"), "hops"), 2 * distance
    return found


def format_reply_trees(messages: DataFrame, best: int | None = None, learn_role: str = "assistant") -> DataFrame:
    """One conversation for each chosen branch of each tree.

    ``messages`` has ``tree``, ``message`` (a number, unique in its tree and larger than that of
    the message it replies to), ``parent``, ``role``, ``text`` and ``score``. The ``best`` branches
    of each tree by mean score are chosen, ties by the smaller leaf, or all of them. Returns
    ``tree``, ``leaf``, ``rank`` (from 1), ``turns``, ``conversation`` and ``loss_spans``: start and
    length, in characters, of the texts in ``learn_role``, on which a model is trained.

    A message whose parent is null, absent or not smaller starts a branch, so replies in a circle
    do no harm. Null trees form one tree. Null texts and roles are empty, null scores count as 0.
    Other columns are ignored. An empty table gives an empty result.
    """
    known = messages.select("tree", F.col("message").alias("parent"))
    messages = stored(
        messages.select("tree", "message", "parent", "role", "text", "score")
        .alias("a")
        .join(known.alias("b"), F.expr("a.tree <=> b.tree and a.parent = b.parent and b.parent < a.message"), "left")
        .select("a.tree", "a.message", "b.parent", "role", "text", "score"),
        "messages",
    )
    on_branch = branches(messages).alias("a").join(messages.alias("b"), F.expr("a.tree <=> b.tree and a.message = b.message"))
    score = F.avg(F.coalesce("score", F.lit(0))).alias("score")
    in_tree = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = on_branch.groupBy("a.tree", "leaf").agg(score).withColumn("rank", F.row_number().over(in_tree))
    if best is not None:
        chosen = chosen.where(F.col("rank") <= best)

    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("&n"))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    body = escaped(F.col("text"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        on_branch.select("a.tree", "leaf", "above", head.alias("head"), body.alias("body"), F.col("role").eqNullSafe(learn_role).alias("learn"))
        .withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
        .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head"))
    )
    span = F.struct("start", F.length("body").cast("long").alias("length"))
    formatted = turns.groupBy("tree", "leaf").agg(
        F.count("*").alias("turns"),
        F.sort_array(F.collect_list(F.struct("start", "turn"))).alias("parts"),
        F.sort_array(F.collect_list(F.when(F.col("learn"), span))).alias("loss_spans"),
    )
    return (
        chosen.alias("a")
        .join(formatted.alias("b"), F.expr("a.tree <=> b.tree and a.leaf = b.leaf"))
        .select("a.tree", "a.leaf", "rank", "turns", F.array_join("parts.turn", "").alias("conversation"), "loss_spans")
    )


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    parts = F.split(conversation, r"\Q" + TURN_END + r"\E")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        role = F.substring(role, F.lit(len(TURN_START) + 1), F.length(role))
        return F.struct(unescaped(F.replace(role, F.lit("&n"), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, turn)


def read_loss_text(conversation: Column, spans: Column) -> Column:
    """All text under the loss spans, one after the other."""
    return F.array_join(
        F.transform(spans, lambda s: unescaped(F.substring(conversation, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )

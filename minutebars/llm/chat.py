r"""Write reply trees as conversations for training, one for each branch that is taken.

A message answers its parent, and several messages may answer the same one.  Every way from a first message to
one that nobody answers is a branch.  Branches are found by joining the table of replies with itself: links one
message up, then two, four and so on, from which each last message collects all messages above it.

A turn is written as ``<turn role>``, its text and ``</turn>``, each on lines of its own.  A text that holds such a mark gets a
backslash before it, also where backslashes stand there already, so that ``turns_of`` gives back every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebars.session import materialize

END = "\n</turn>\n"
# What a text must not hold as it is: a mark, with all backslashes before it.
_MARK = r"\\*</?turn"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"\\$0")


def unescaped(text: Column) -> Column:
    """A text as it was before it was written into a conversation."""
    return F.regexp_replace(text, rf"\\({_MARK})", "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"))


def turns_of(formatted: Column) -> Column:
    """Read a written conversation back: an array of ``role`` and ``text``."""
    parts = F.split(formatted, END)
    def turn(part: Column) -> Column:
        header = F.substring_index(part, "\n", 1)
        role = F.url_decode(F.regexp_extract(header, "^<turn (.*)>$", 1))
        text = part.substr(F.length(header) + 2, F.length(part))
        return F.struct(role.alias("role"), unescaped(text).alias("text"))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def trained_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before they were written."""
    return F.transform(loss, lambda span: unescaped(formatted.substr(span.start + 1, span.length)))


def replies_in_order(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each answering the one before it.

    Rows of one turn stand by role and then text; rows without a turn come first.
    """
    rows = conversations.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text", F.xxhash64("text").alias("digest"))
    number = F.row_number().over(Window.partitionBy("tree_id").orderBy("turn", "role", "digest"))
    return rows.select("tree_id", number.alias("message_id"), (number - 1).alias("parent_id"), "role", "text",
                       F.lit(None).cast("double").alias("score"))


def _links_up(nodes: DataFrame) -> list[DataFrame]:
    """Tables of the message 1, 2, 4, ... replies above each message, as far as there are any."""
    above = nodes.select("tree", F.col("message_id").alias("parent_id"), F.col("at").alias("up"))
    links = [materialize(nodes.join(above, ["tree", "parent_id"]).select("tree", "at", "up"), "replies")]
    messages = nodes.count()
    while not links[-1].isEmpty() and 2 ** (len(links) - 1) < messages:
        further = links[-1].select("tree", F.col("at").alias("up"), F.col("up").alias("further"))
        links.append(materialize(links[-1].join(further, ["tree", "up"]).select("tree", "at", F.col("further").alias("up")), "replies"))
    return links


def _branches(nodes: DataFrame) -> DataFrame:
    """Every message of every branch: ``tree``, ``leaf``, ``at`` and how many replies it is above the leaf."""
    links = _links_up(nodes)
    leaves = nodes.select("tree", "at").join(links[0].select("tree", F.col("up").alias("at")), ["tree", "at"], "left_anti")
    # A message that still has one above it after as many steps as there are messages answers itself in a circle.
    found = leaves.join(links[-1], ["tree", "at"], "left_anti").select("tree", F.col("at").alias("leaf"), "at", F.lit(0).alias("above"))
    for step in reversed(range(len(links))):
        both = F.array(F.struct("at", "above"), F.struct(F.col("up").alias("at"), (F.col("above") + 2 ** step).alias("above")))
        found = found.join(links[step], ["tree", "at"], "left").select("tree", "leaf", F.inline(both)).where("at IS NOT NULL")
    return found


def format_branches(messages: DataFrame, branches: int | None = 1, trained_role: str = "assistant") -> DataFrame:
    """Write the best ``branches`` of every reply tree (None: all) as one conversation each.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree), ``parent_id``, ``role``,
    ``text`` and ``score``.  Branches rank by the mean score of their messages, unknown
    scores last, and then by their last message's id.  Returns ``tree_id``, ``leaf_id``, ``branch_rank``,
    ``score``, ``formatted`` and ``loss``: the ``start`` and ``length`` in characters of
    each text of ``trained_role``, on which a model is trained.

    A message whose parent is null or not in the tree starts branches of its own.  Null roles and texts count as
    empty.  Rows without a tree_id are one tree.  Of rows that repeat a message_id, the one with the
    least role and text stands.  Replies in a circle have no first message and belong to no branch.
    A conversation is one value, so it has to fit in a task's memory; only texts of one tree are gathered.
    """
    texts = messages.select(
        F.struct("tree_id").alias("tree"), "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "score")
    # Lengths are taken here so that branches are found, ranked and measured without moving any text.
    header, body = F.length(_header(F.col("role"))), F.length(_escaped(F.col("text")))
    narrow = texts.select("tree", "message_id", "parent_id", "score", F.struct("role", F.xxhash64("text").alias("digest")).alias("first"),
                          header.alias("header"), body.alias("body"))
    chosen = narrow.groupBy("tree", "message_id").agg(
        F.min_by(F.struct("parent_id", "score", "header", "body", F.col("first.role").alias("role")), "first").alias("one"))
    order = Window.partitionBy("tree").orderBy("message_id")
    nodes = materialize(chosen.select("tree", "message_id", "one.*", F.row_number().over(order).alias("at")), "messages")

    whole = Window.partitionBy("tree", "leaf").orderBy(F.col("above").desc())
    members = _branches(nodes).join(nodes.drop("parent_id"), ["tree", "at"])
    size = F.col("header") + F.col("body") + len(END)
    start = F.coalesce(F.sum(size).over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("header")
    part = F.struct((-F.col("above")).alias("order"), "at", "start", F.col("body").alias("length"),
                    (F.col("role") == trained_role).alias("trained"))
    paths = members.withColumn("start", start).groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(part)).alias("path"), F.avg("score").alias("score"),
        F.max_by("message_id", -F.col("above")).alias("leaf_id"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.col("score").desc_nulls_last(), "leaf"))
    paths = paths.withColumn("branch_rank", rank)
    if branches is not None:
        paths = paths.where(F.col("branch_rank") <= branches)

    row = F.struct("message_id", "role", F.xxhash64("text").alias("digest"), "text")
    trees = texts.groupBy("tree").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    first = F.filter("rows", lambda x, i: (i == 0) | ~x.message_id.eqNullSafe(F.get("rows", i - 1).message_id))

    def written(step: Column) -> Column:
        turn = F.element_at("turns", step.at)
        return F.concat(_header(turn.role), _escaped(turn.text), F.lit(END))

    loss = F.transform(F.filter("path", lambda p: p.trained),
                       lambda p: F.struct(p.start.cast("int").alias("start"), p.length.alias("length")))
    return trees.select("tree", first.alias("turns")).join(paths, "tree").select(
        "tree.tree_id", "leaf_id", "branch_rank", "score",
        F.array_join(F.transform("path", written), "").alias("formatted"), loss.alias("loss"))

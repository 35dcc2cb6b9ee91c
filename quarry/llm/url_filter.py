"""URL verdicts from host and path rules, and from character models where no rule fits.

Two Markov models over characters, one of accepted and one of rejected URLs, give
every URL the mean difference of its log-likelihoods. The order of the models varies:
a context that was rarely seen leans on the shorter one inside it (Witten-Bell
smoothing). The cut between the verdicts is the one that separates the URLs that
rules had decided best.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import free_name, staged

#: Characters before the last one that the longest context holds.
ORDER = 3
START, END = "\x02", "\x03"
#: Probability of a character that neither model has seen: one among so many.
ALPHABET = 1000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written ``host/path``, that covers the host or a parent of it and a path prefix."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row for each character of each URL, with the ``ORDER`` characters before it."""
    padded = F.split(F.concat(F.lit(START * ORDER), F.col("url"), F.lit(END)), "")
    grams = F.transform(
        F.sequence(F.lit(1), F.size("chars") - ORDER), lambda i: F.array_join(F.slice("chars", i, ORDER + 1), "")
    )
    return urls.select(*keep, padded.alias("chars")).select(*keep, F.explode(grams).alias("gram"))


def _contexts(counts: DataFrame, order: int) -> DataFrame:
    """For each context of ``order`` characters: what followed it in either class, and how often."""
    cut = counts.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
    )
    return cut.groupBy(F.left("gram", F.lit(order)).alias(f"context{order}")).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.right("gram", F.lit(1)), F.struct("accepted", "rejected")))
        ).alias(f"next{order}"),
        *(F.sum(c).alias(f"{c}_seen{order}") for c in ("accepted", "rejected")),
        *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds{order}") for c in ("accepted", "rejected")),
    )


def gram_ratios(grams: DataFrame, labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratio (accepted over rejected) of each distinct gram's last character.

    ``grams`` has the column gram; ``labelled`` has url and the boolean accepted.
    """
    counts = staged(
        _grams(labelled, "accepted")
        .groupBy("gram")
        .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")),
        "url-grams",
    )
    scored = grams.select("gram").distinct()
    chance = {c: F.lit(1.0 / ALPHABET) for c in ("accepted", "rejected")}
    last = F.right("gram", F.lit(1))
    for order in range(ORDER + 1):
        table = _contexts(counts, order)
        context = F.left(F.right("gram", F.lit(order + 1)), F.lit(order))
        scored = scored.withColumn(f"context{order}", context).join(
            F.broadcast(table) if order == 0 else table, f"context{order}", "left"  # order 0 has one context
        )
        for c in chance:
            seen = F.coalesce(F.col(f"{c}_seen{order}"), F.lit(0))
            kinds = F.coalesce(F.col(f"{c}_kinds{order}"), F.lit(0))
            here = F.coalesce(F.try_element_at(f"next{order}", last)[c], F.lit(0))
            name = f"{c}_chance{order}"
            scored = scored.withColumn(
                name, F.when(seen > 0, (here + kinds * chance[c]) / (seen + kinds)).otherwise(chance[c])
            )
            chance[c] = F.col(name)
    return scored.select("gram", (F.log(chance["accepted"]) - F.log(chance["rejected"])).alias("ratio"))


def best_cut(scored: DataFrame) -> float:
    """The score that separates accepted from rejected URLs with the fewest mistakes per class.

    Scores are counted in steps of a hundredth. Without both classes the cut is 0.
    """
    steps = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    upto = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_steps = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    right = F.sum("rejected").over(upto) / F.sum("rejected").over(all_steps) - F.sum("accepted").over(upto) / F.sum(
        "accepted"
    ).over(all_steps)
    following = F.lead("score").over(Window.orderBy("score"))
    best = (
        steps.select(((F.col("score") + following) / 2).alias("cut"), F.try_add(right, F.lit(0.0)).alias("right"))
        .where("cut is not null and right is not null")
        .orderBy(F.desc("right"), "cut")
        .first()
    )
    return best["cut"] if best else 0.0


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Add host, path, rule, score and verdict (``allow`` or ``block``) to every page.

    ``rules`` maps ``host/path`` to a verdict. The longest fitting rule decides; the
    URLs that rules decide train the two character models, which judge the rest.
    Each distinct URL is scored once, however many pages share it. A null URL counts
    as an empty one, which the models score by its end alone. Without URLs that a
    rule decides, or with those of one verdict only, the models know nothing of the
    difference and the score's sign decides, ties being allowed. Columns named like
    an added one are replaced.
    """
    added = ["host", "path", "rule", "score", "verdict"]
    pages = pages.drop(*added)
    text = F.coalesce(F.col(url_col), F.lit(""))
    distinct = pages.select(text.alias("url")).distinct()
    host, path = host_and_path(F.col("url"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    urls = staged(
        distinct.withColumns({"url_id": F.monotonically_increasing_id(), "host": host, "path": path})
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("accepted", F.try_element_at(verdicts, F.col("rule")) == "allow"),
        "urls",
    )
    grams = _grams(urls, "url_id")
    ratios = staged(gram_ratios(grams, urls.where("accepted is not null")), "url-ratios")
    scores = staged(grams.join(ratios, "gram").groupBy("url_id").agg(F.avg("ratio").alias("score")), "url-scores")
    judged = urls.join(scores, "url_id")
    cut = best_cut(judged.where("accepted is not null"))
    allowed = F.coalesce(F.col("accepted"), F.col("score") >= cut)
    judged_url = free_name(pages, "judged_url")
    judged = judged.select(
        F.col("url").alias(judged_url), "host", "path", "rule", "score",
        F.when(allowed, "allow").otherwise("block").alias("verdict"),
    )
    return pages.join(judged, text == F.col(judged_url)).drop(judged_url)

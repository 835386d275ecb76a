"""Allow and block lists for web addresses, matched in a trie.

Rules are written ``host/path``. A rule covers its host, all subdomains and
every address whose path starts with the rule's path; of several fitting rules
the longest one decides. The trie runs over the host's labels from the top
domain down, then over path segments, so a look-up takes as many steps as the
address has labels and segments, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.frames import spare_name

# The trie is sent to every executor; at about 300 bytes a rule this bounds it.
MAX_RULES = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlTrie:
    """Rules by reversed host labels and path segments.

    A node is ``[host labels, path segments, endings]``. ``endings`` maps the
    start of a following segment to the rule that ends inside it.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        """``rules``: pairs of a verdict and a rule; a later pair replaces an equal earlier rule."""
        self.root: list[dict] = [{}, {}, {}]
        for n, (verdict, rule) in enumerate(rules, 1):
            if n > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node[0].setdefault(label, [{}, {}, {}])
            *segments, last = (slash + path).split("/")
            for segment in segments:
                node = node[1].setdefault(segment, [{}, {}, {}])
            node[2][last] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict; deeper hosts win over longer paths."""
        node, best, segments = self.root, None, path.split("/")
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            best = self._in_path(node, segments) or best
        return best or (None, None)

    @staticmethod
    def _in_path(node: list[dict], segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            fitting = [e for e in node[2] if segment.startswith(e)]
            best = node[2][max(fitting, key=len)] if fitting else best
            node = node[1].get(segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, with A-Z in lower case; the path goes on to ``?``, ``#`` or the
    end. Both are empty for a null address or one without ``://``. ``rule`` is
    null where none fits; ``verdict`` is then ``otherwise``. Columns of
    ``pages`` that have one of these four names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.find(h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    host, path = F.translate(part(1), UPPER, LOWER), part(2)
    found = spare_name(pages, "found")
    return pages.withColumns({found: match(host, path), "host": host, "path": path}).withColumns(
        {"rule": F.col(found)["rule"], "verdict": F.coalesce(F.col(found)["verdict"], F.lit(otherwise))}
    ).drop(found)

"""Allow and block rules over page addresses, the longest matching rule deciding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
MAX_RULES = 1_000_000  # the trie travels to every task; about 300 bytes a rule


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    A rule's last path segment may be partial (``/en/1`` also fits
    ``/en/17``), so the node before it keeps the beginnings allowed there.
    """

    def __init__(self, rules: list[Rule]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every task")
        self.hosts: dict = {}
        for rule in rules:
            if rule.verdict not in ("allow", "block"):
                raise ValueError(f"verdict of {rule} must be allow or block")
            node = self.hosts
            for label in reversed(rule.host.translate(LOWER).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})  # the paths of this host
            *segments, last = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            # Of an allow and a block rule for the same address, block holds.
            starts = node.setdefault(None, {})
            if last not in starts or rule.verdict == "block":
                starts[last] = rule

    @staticmethod
    def _longest_path(node: dict, path: str) -> Rule | None:
        found = None
        for segment in path.split("/"):
            starts = node.get(None, {})
            for end in range(min(len(segment), max(map(len, starts), default=-1)), -1, -1):
                if segment[:end] in starts:
                    found = starts[segment[:end]]
                    break
            if segment not in node:
                break
            node = node[segment]
        return found

    def match(self, host: str, path: str) -> Rule | None:
        """The rule of the longest fitting host, and of its rules the longest fitting path."""
        node, found = self.hosts, None
        for label in reversed(host.split(".")):
            if label not in node:
                break
            node = node[label]
            if None in node:
                found = self._longest_path(node[None], path) or found
        return found


def split_address(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def judge_pages(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the deciding rule's host and path, null where none fits; such
    pages get ``default``. A null url, or one without ``://``, has an empty host
    and path. Repeated rows are judged each on their own and a null ``page_id``
    is passed on. Only the id and the url are read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["url"]:
                host, path = split_address(url)
                rule = trie.value.match(host, path)
                out.append((host, path, rule and rule.host + rule.path, rule.verdict if rule else default))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict"]).assign(page_id=batch["page_id"].array)

    rows = pages.select("page_id", "url")
    return rows.mapInPandas(
        judge, f"host string, path string, rule string, verdict string, page_id {rows.schema['page_id'].dataType.simpleString()}"
    ).select("page_id", "host", "path", "rule", "verdict")

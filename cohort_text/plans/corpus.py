"""Shared intermediates of the group text profile, built lazily from the input tables.

A :class:`Corpus` wires the operators together the same way for every job, so that each
job is a short composition and every job starts from the raw tables.  Each property
returns a lazy DataFrame; only the clean memberships are written at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohort_text.operators import groups as G
from cohort_text.operators import ingest as I
from cohort_text.operators import manifest as M
from cohort_text.operators import scoring as S
from cohort_text.operators import tokens as T
from cohort_text.plans import storage
from cohort_text.sources import tables

MIN_USERS = 100
TOP_K = 20
GROUP_K = 10


@dataclass
class Corpus:
    """Inputs and derived tables of one run.

    ``lines`` defaults to every captured line; pass ``use_manifest=True`` to restrict the
    run to the files listed in the manifest.
    """

    spark: SparkSession
    folder: str
    use_manifest: bool = False
    min_users: int = MIN_USERS
    group_k: int = GROUP_K
    _cache: dict = field(default_factory=dict, repr=False)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # inputs -------------------------------------------------------------------------
    @property
    def raw_lines(self) -> DataFrame:
        """Every captured line, spread over the task slots."""
        return self._memo("raw", lambda: tables.feed_lines(self.spark, self.folder))

    @property
    def manifest(self) -> DataFrame:
        """The manifest table of capture file paths."""
        return self._memo("manifest", lambda: tables.capture_manifest(self.spark, self.folder))

    @property
    def lines(self) -> DataFrame:
        """The lines the run reads: all, or only the listed files'."""
        if not self.use_manifest:
            return self.raw_lines
        return self._memo("lines", lambda: M.manifest_scan(self.manifest, self.raw_lines))

    @property
    def user_groups(self) -> DataFrame:
        """Raw membership rows."""
        return self._memo("ug", lambda: tables.user_groups(self.spark, self.folder))

    @property
    def keywords(self) -> DataFrame:
        """Labelled keyword rows."""
        return self._memo("kw", lambda: tables.keyword_sets(self.spark, self.folder))

    # ingestion ----------------------------------------------------------------------
    @property
    def classified(self) -> DataFrame:
        """Every line with its kind, reason and post fields."""
        return self._memo("classified", lambda: I.classified_lines(self.lines))

    @property
    def posts(self) -> DataFrame:
        """Post lines: (source_file, line_no, user_id, text)."""
        return self._memo("posts", lambda: self.classified.filter("is_post")
                          .select("source_file", "line_no", "user_id", "text"))

    @property
    def memberships(self) -> DataFrame:
        """Clean one-group-per-user memberships, written once and read back.

        Spark splits the partition of a prolific author in a join only if the other side
        comes straight from a shuffled scan, not from an aggregation on the join key.
        """
        return self._memo("members", lambda: storage.write_table(
            G.load_memberships(self.user_groups), storage.work_dir(self.spark, "memberships")))

    @property
    def grouped_posts(self) -> DataFrame:
        """Posts with their author's group (7 when none)."""
        return self._memo("grouped", lambda: G.assign_groups(self.posts, self.memberships))

    # tokens -------------------------------------------------------------------------
    @property
    def tokenized(self) -> DataFrame:
        """Posts with their token lists."""
        return self._memo("tok", lambda: T.tokenize_posts(self.posts))

    @property
    def mentions(self) -> DataFrame:
        """The mention fact table (user_id, group_id, token)."""
        return self._memo("mentions", lambda: T.token_mentions(self.tokenized, self.memberships))

    @property
    def reach(self) -> DataFrame:
        """Distinct users per token; groups play no part, so memberships aren't joined."""
        return self._memo("reach", lambda: T.token_reach(T.user_tokens(self.tokenized)))

    @property
    def frequent(self) -> DataFrame:
        """Tokens with reach of at least ``min_users``."""
        return self._memo("frequent", lambda: T.frequent_tokens(self.reach, self.min_users))

    @property
    def group_reach(self) -> DataFrame:
        """Distinct users per (group, token)."""
        return self._memo("greach", lambda: T.group_token_reach(self.mentions))

    @property
    def popularity(self) -> DataFrame:
        """Relative popularity of frequent tokens per group."""
        return self._memo("pop", lambda: S.relative_popularity(self.group_reach, self.min_users))

    @property
    def ranking(self) -> DataFrame:
        """Each group's top ``group_k`` tokens."""
        return self._memo("rank", lambda: S.top_tokens_per_group(self.popularity, self.group_k))

    def matches(self, exact: bool = False) -> DataFrame:
        """Ranked tokens paired with the keywords they contain (or equal)."""
        return S.keyword_matches(self.ranking, self.keywords, exact=exact)

    def attribution(self, exact: bool = False) -> DataFrame:
        """Per keyword label, the best-matching group and its score."""
        return S.attribution(self.matches(exact), self.keywords)


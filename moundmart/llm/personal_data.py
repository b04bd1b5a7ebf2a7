"""Removing personal data, and the terms that would still give it away.

Email addresses, IP addresses, card numbers and phone numbers are the protected entities. After
Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016), a
term discloses an entity when their pointwise mutual information comes close to the entity's whole
information content. What is left, IC(entity) - PMI(entity, term) = -log2 P(entity | term), is
estimated from the documents in which both occur.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.llm.corpus import WORD_PATTERN, semi_join_docs, prepare_corpus, words
from moundmart.llm.spans import find_pattern_matches, build_placeholder, redact
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import broadcast_if_small, materialize_for_join
from moundmart.sources.folders import materialize

# The look-behinds and possessive repeats change no match. They keep long runs of letters or digits
# from costing quadratic time or overflowing the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_KINDS = ("generalised", "removed")

# Every valid entity holds one of these; years, prices and other everyday numbers do not.
_PREFILTER_PATTERNS = (
    r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]",
    r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    r"[0-9](?:[\x20-]?[0-9]){12}",
    r"\+[0-9][\x20().0-9-]{8}",
)
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WORD_CHAR_PATTERN = WORD_PATTERN.removesuffix("+")


def first_letters(term: Column) -> Column:
    """A generalisation that needs no taxonomy: all words that begin alike."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class PiiSanitiser:
    """Treats a term as disclosing if it leaves `hidden_bits` or fewer of an entity unknown.

    Term and entity must share `min_documents` documents, not all with the same text. `protected`
    lists further words or names to treat as entities. `generalise` maps a term to a broader one.
    """

    hidden_bits: float = 0.5
    min_documents: int = 3
    protected: Sequence[str] = ()
    generalise: Callable[[Column], Column] = first_letters

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Each `doc_id` with its sanitised `text` and its `spans` (`start`, `end`, `kind`).

        Entities give way to placeholders. In the documents that held an entity, a term that
        discloses it is generalised, or removed if the broader term discloses too. Documents without
        entities stay as they are; an empty or null text comes back empty. Entities of different
        kinds may overlap. A repeated id gives one row, a null id none. Only built-in functions run.

        Terms are counted in all documents, but only texts that may hold an entity enter a join.
        """
        docs = prepare_corpus(docs)
        suspects = materialize(docs.filter(self._is_suspect()))
        entities = materialize(self._entities(suspects))
        terms = self._term_spans(
            suspects, materialize(self._disclosing(docs, suspects, entities))
        )
        hidden = entities.drop("value").withColumn(
            "replacement", build_placeholder("kind")
        )
        untouched = docs.filter(~self._is_suspect()).withColumn("spans", F.array())
        return redact(suspects, hidden.unionByName(terms), TERM_KINDS).unionByName(
            untouched
        )

    def _protected_pattern(self) -> str:
        names = "|".join(map(re.escape, sorted(self.protected, key=len, reverse=True)))
        return f"(?iu)(?<!{_WORD_CHAR_PATTERN})(?:{names})(?!{_WORD_CHAR_PATTERN})"

    def _is_suspect(self) -> Column:
        """True for every text that holds an entity, and for few others."""
        text = F.col("text")
        has_telltale = text.rlike("[0-9@]") & text.rlike("|".join(_PREFILTER_PATTERNS))
        has_name = (
            text.rlike(self._protected_pattern()) if self.protected else F.lit(False)
        )
        return has_telltale | has_name

    def _entities(self, docs: DataFrame) -> DataFrame:
        """The spans of entities, each with a `value` that ignores how it was written."""
        names = {"protected": self._protected_pattern()} if self.protected else {}
        found = find_pattern_matches(docs, PATTERNS | names)
        kind, digits = F.col("kind"), F.col("digits")
        is_valid = (
            F.when(
                kind == "ip",
                F.col("value").rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
            )
            .when(
                kind == "card",
                F.when(F.length(digits).between(13, 19), _passes_luhn(digits)),
            )
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(True)
        )
        valid = found.withColumn(
            "digits", F.regexp_replace("value", "[^0-9]", "")
        ).filter(is_valid)
        value = F.when(kind.isin("card", "phone"), digits).otherwise(F.lower("value"))
        return valid.withColumn("value", value).drop("digits")

    def _terms(self, docs: DataFrame, *keys: str) -> DataFrame:
        """A hash of each distinct word of a text, and of each distinct broader term."""
        distinct = docs.withColumn("words", F.array_distinct(words("text")))
        own = F.transform("words", lambda word: F.xxhash64(word))
        broader = F.transform("words", lambda word: F.xxhash64(self.generalise(word)))
        return distinct.select(
            *keys, F.explode(F.array_union(own, broader)).alias("term")
        )

    def _recurring(self, entities: DataFrame) -> DataFrame:
        """The `doc_id`, `entity` and `entity_documents` of entities that enough documents hold.

        Entities that occur in exactly the same documents are disclosed by the same terms, so one
        stands for all. Copies of a long address list thus cost no more than one address.
        """
        held = entities.select(
            "doc_id", F.xxhash64("kind", "value").alias("entity")
        ).distinct()
        spread = held.groupBy("entity").agg(
            F.count("*").alias("entity_documents"),
            F.bit_xor(F.xxhash64("doc_id")).alias("digest"),
        )
        enough = spread.filter(F.col("entity_documents") >= self.min_documents)
        chosen = enough.groupBy("entity_documents", "digest").agg(
            F.min("entity").alias("entity")
        )
        return skew_join(held, chosen.drop("digest"), ["entity"])

    def _disclosing(
        self, docs: DataFrame, suspects: DataFrame, entities: DataFrame
    ) -> DataFrame:
        """The `doc_id` and `term` of the terms that disclose one of the document's entities."""
        held = materialize(self._recurring(entities))
        holders = semi_join_docs(suspects, held).withColumn(
            "wording", F.xxhash64("text")
        )
        beside = materialize(self._terms(holders, "doc_id", "wording"))
        often = (
            beside.groupBy("term").count().filter(F.col("count") >= self.min_documents)
        )
        candidates = materialize_for_join(often.select("term"))
        anywhere = skew_join(self._terms(docs), candidates, ["term"], "left_semi")
        counts = materialize_for_join(
            anywhere.groupBy("term").agg(F.count("*").alias("term_documents"))
        )

        def discloses(shared: Column) -> Column:
            # One more document is assumed to hold the term without the entity.
            return -F.log2(shared / (F.col("term_documents") + 1)) <= self.hidden_bits

        # A term that is more common than the entity cannot disclose it, and is never paired.
        possible = discloses(F.col("entity_documents"))
        counted = skew_join(beside, counts, ["term"])
        held = broadcast_if_small(held)
        pairs = materialize(skew_join(counted, held, ["doc_id"], where=possible))
        is_attested = (F.count("*") >= self.min_documents) & (
            F.min("wording") < F.max("wording")
        )
        verdicts = pairs.groupBy("entity", "term", "term_documents").agg(
            (is_attested & discloses(F.count("*"))).alias("discloses")
        )
        disclosing = verdicts.filter("discloses").select("entity", "term")
        flagged = skew_join(pairs, disclosing, ["entity", "term"], "left_semi")
        return flagged.select("doc_id", "term").distinct()

    def _term_spans(self, docs: DataFrame, disclosing: DataFrame) -> DataFrame:
        found = find_pattern_matches(
            semi_join_docs(docs, disclosing), {"word": WORD_PATTERN}
        )
        word = F.lower("value")
        found = found.withColumns(
            {"term": F.xxhash64(word), "broader": self.generalise(word)}
        )
        flagged = found.join(disclosing, ["doc_id", "term"], "left_semi")
        too_narrow = disclosing.withColumn("is_too_narrow", F.lit(True))
        flagged = flagged.withColumn("term", F.xxhash64("broader"))
        flagged = flagged.join(too_narrow, ["doc_id", "term"], "left")
        is_safe = F.isnull("is_too_narrow") & F.isnotnull("broader")
        generalised, removed = map(F.lit, TERM_KINDS)
        return flagged.select(
            "doc_id",
            F.when(is_safe, generalised).otherwise(removed).alias("kind"),
            "start",
            "end",
            F.when(is_safe, F.col("broader"))
            .otherwise(build_placeholder(removed))
            .alias("replacement"),
        )


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts as the cross sum of its double."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, 1)
        doubled = F.translate(digit, "0123456789", "0246813579")
        return total + F.when(place % 2 == 0, doubled).otherwise(digit).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0

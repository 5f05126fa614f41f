"""License scan: ordered signature rules over whole texts.

Every rule is a regular expression behind keywords, of which each of its matches holds one,
so a text meets only the rules of which it holds a keyword.  Rules are ranked by how exact their wording is.  A detection that lies
inside one of the same or a higher rank is suppressed, as "GPL" inside a full "LGPL version 3" notice.
All steps are built-in functions in one pass over the table, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that stand between words: ASCII other than letters and digits.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that always count, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# label | name of the license in a notice (regular expression) | keywords, of which each such name holds one | page of its text
_LICENSES = r"""
0bsd | (?:zero-clause bsd|bsd zero clause) license | zero | opensource\.org/licenses?/0bsd
afl-3.0 | academic free license,? (?:version|v\.?) ?3(?:\.0)? | academic | opensource\.org/licenses?/afl-3\.0
agpl-3.0 | (?:gnu )?affero general public license,? (?:version|v\.?) ?3(?:\.0)? | affero | gnu\.org/licenses/agpl
apache-1.1 | apache (?:software )?license,? (?:version|v\.?) ?1\.1 | apache | apache\.org/licenses/license-1\.1
apache-2.0 | apache (?:software )?license,? (?:version|v\.?) ?2(?:\.0)? | apache | apache\.org/licenses/license-2\.0
artistic-1.0 | artistic license,? (?:version |v\.?)?1(?:\.0)? | artistic | opensource\.org/licenses?/artistic-1\.0
artistic-2.0 | artistic license,? (?:version |v\.?)?2(?:\.0)? | artistic | opensource\.org/licenses?/artistic-2\.0
beerware | beer-?ware license | beer | people\.freebsd\.org/~phk
bsd-2-clause | (?:simplified bsd|(?:2|two)[- ]clause bsd|bsd (?:2|two)[- ]clause) license | bsd | opensource\.org/licenses?/bsd-2-clause
bsd-3-clause | (?:(?:new|modified|revised) bsd|(?:3|three)[- ]clause bsd|bsd (?:3|three)[- ]clause) license | bsd | opensource\.org/licenses?/bsd-3-clause
bsd-4-clause | (?:original bsd|(?:4|four)[- ]clause bsd|bsd (?:4|four)[- ]clause) license | bsd | directory\.fsf\.org/wiki/license:bsd-4-clause
bsl-1.0 | boost software license,? (?:version |v\.?)?1\.0 | boost | boost\.org/license_1_0
busl-1.1 | business source license,? (?:version |v\.?)?1\.1 | business | mariadb\.com/bsl11
cc-by-3.0 | (?:cc[ -]by|(?:creative commons )?attribution)[ -]3\.0 | cc,attribution | creativecommons\.org/licenses/by/3\.0
cc-by-4.0 | (?:cc[ -]by|(?:creative commons )?attribution)[ -](?:4\.0|international) | cc,attribution | creativecommons\.org/licenses/by/4\.0
cc-by-nc-3.0 | (?:cc[ -]by-nc|attribution-noncommercial)[ -]3\.0 | by-nc,noncommercial | creativecommons\.org/licenses/by-nc/3\.0
cc-by-nc-4.0 | (?:cc[ -]by-nc|attribution-noncommercial)[ -]4\.0 | by-nc,noncommercial | creativecommons\.org/licenses/by-nc/4\.0
cc-by-nc-nd-4.0 | (?:cc[ -]by-nc-nd|attribution-noncommercial-noderivatives)[ -]4\.0 | by-nc,noncommercial | creativecommons\.org/licenses/by-nc-nd/4\.0
cc-by-nc-sa-4.0 | (?:cc[ -]by-nc-sa|attribution-noncommercial-sharealike)[ -]4\.0 | by-nc,noncommercial | creativecommons\.org/licenses/by-nc-sa/4\.0
cc-by-nd-4.0 | (?:cc[ -]by-nd|attribution-noderivatives)[ -]4\.0 | by-nd,noderivatives | creativecommons\.org/licenses/by-nd/4\.0
cc-by-sa-3.0 | (?:cc[ -]by-sa|attribution-sharealike)[ -]3\.0 | by-sa,sharealike | creativecommons\.org/licenses/by-sa/3\.0
cc-by-sa-4.0 | (?:cc[ -]by-sa|attribution-sharealike)[ -]4\.0 | by-sa,sharealike | creativecommons\.org/licenses/by-sa/4\.0
cc0-1.0 | (?:cc0(?: 1\.0)?|creative commons zero)(?: universal)?(?: license)? | cc0,creative | creativecommons\.org/publicdomain/zero/1\.0
cddl-1.0 | common development and distribution license(?:,? (?:version |v\.?)?1\.0)? | distribution | opensource\.org/licenses?/cddl-1\.0
cecill-2.1 | cecill(?: free software)? license(?: agreement)?(?:,? (?:version |v\.?)?2\.1)? | cecill | cecill\.info
cpl-1.0 | common public license(?:,? (?:version |v\.?)?1\.0)? | common | opensource\.org/licenses?/cpl1\.0
ecl-2.0 | educational community license(?:,? (?:version |v\.?)?2\.0)? | educational | opensource\.org/licenses?/ecl-2\.0
epl-1.0 | eclipse public license,?(?: -)? (?:version |v\.? ?)?1\.0 | eclipse | eclipse\.org/legal/epl-v10
epl-2.0 | eclipse public license,?(?: -)? (?:version |v\.? ?)?2\.0 | eclipse | eclipse\.org/legal/epl-2\.0
eupl-1.2 | european union public licen[cs]e(?:,? (?:version |v\.? ?)?1\.2)? | european | joinup\.ec\.europa\.eu/[a-z/]*eupl
gfdl-1.3 | gnu free documentation license(?:,? version 1\.3)? | documentation | gnu\.org/licenses/fdl
gpl-2.0 | (?:gnu )?general public license,? (?:version|v\.?) ?2(?:\.0)? | general | gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0
gpl-3.0 | (?:gnu )?general public license,? (?:version|v\.?) ?3(?:\.0)? | general | gnu\.org/licenses/gpl-3\.0
isc | isc license | isc | opensource\.org/licenses?/isc
lgpl-2.1 | (?:gnu )?(?:lesser|library) general public license,? (?:version|v\.?) ?2(?:\.1)? | general | gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1
lgpl-3.0 | (?:gnu )?lesser general public license,? (?:version|v\.?) ?3(?:\.0)? | lesser | gnu\.org/licenses/lgpl-3\.0
lppl-1.3c | latex project public license(?:,? version 1\.3c?)? | latex | latex-project\.org/lppl
mit | (?:mit|expat) license | mit,expat | opensource\.org/licenses?/mit
mpl-1.1 | mozilla public license,? (?:version|v\.?) ?1\.1 | mozilla | mozilla\.org/mpl/1\.1
mpl-2.0 | mozilla public license,? (?:version|v\.?) ?2\.0 | mozilla | mozilla\.org/(?:en-us/)?mpl/2\.0
ms-pl | microsoft public license | microsoft | opensource\.org/licenses?/ms-pl
mulanpsl-2.0 | mulan psl v2 | mulan | license\.coscl\.org\.cn/mulanpsl2
ncsa | university of illinois/ncsa open source license | ncsa | opensource\.org/licenses?/ncsa
odbl-1.0 | open (?:data commons open )?database license | database | opendatacommons\.org/licenses/odbl
ofl-1.1 | sil open font license(?:,? version 1\.1)? | font | (?:scripts\.sil\.org/ofl|openfontlicense\.org)
openssl | openssl license | openssl | openssl\.org/source/license
osl-3.0 | open software license,? (?:version|v\.?) ?3\.0 | open | opensource\.org/licenses?/osl-3\.0
php-3.01 | php license(?:,? version 3\.01)? | php | php\.net/license/3_01
postgresql | postgresql licen[cs]e | postgresql | postgresql\.org/about/licence
psf-2.0 | python software foundation license(?: version 2)? | python | docs\.python\.org/3/license
sspl-1.0 | server side public license | server | mongodb\.com/licensing/server-side-public-license
unlicense | (?:the unlicense|released into the public domain) | unlicense,domain | unlicense\.org
upl-1.0 | universal permissive license | universal | opensource\.org/licenses?/upl
vim | vim license | vim | vimhelp\.org/uganda
w3c | w3c software (?:notice and )?license | w3c | w3\.org/consortium/legal/copyright-software
wtfpl | do what the f\w+ you want to public license | want | wtfpl\.net
zlib | zlib(?:/libpng)? license | zlib | zlib\.net/zlib_license
zpl-2.1 | zope public license(?:,? \(?zpl\)?)?(?:,? version 2\.1)? | zope | opensource\.org/licenses?/zpl-2\.1
"""

# What each rank of rules looks for, from the most to the least exact, and its score.
_RANKS = (("an SPDX tag", 1.0), ("the page of the license text", 0.95), ("a full name", 0.9), ("a family name", 0.6))
# Families named without a version: label, expression, keyword.
_FAMILIES = (
    ("gpl", r"(?:gnu )?general public license", "general"), ("gpl", r"(?:gnu )?gpl", "gpl"),
    ("lgpl", r"(?:gnu )?lesser general public license", "lesser"), ("lgpl", r"(?:gnu )?lgpl", "lgpl"),
    ("agpl", r"(?:gnu )?affero general public license", "affero"), ("agpl", r"(?:gnu )?agpl", "agpl"), ("apache", r"apache (?:software )?license", "apache"),
    ("bsd", r"bsd(?:-style)? license", "bsd"), ("creative-commons", r"creative commons", "creative"),
    ("mozilla", r"mozilla public license", "mozilla"), ("eclipse", r"eclipse public license", "eclipse"),
    ("proprietary", r"all rights reserved", "reserved"), ("proprietary", r"proprietary and confidential", "proprietary"),
    ("non-commercial", r"for non-?commercial (?:use|purposes) only", "commercial"),
    ("public-domain", r"(?:in|to) the public domain", "domain"))
def _words(name: str) -> str:
    """The expression with any characters between words where it has a space."""
    for space, gap in (("[ -]", _GAP + "{1,8}"), ("[- ]", _GAP + "{1,8}"), (" ?", _GAP + "{0,8}"), (" ", _GAP + "{1,8}")):
        name = name.replace(space, gap)
    return name


def rules() -> list[tuple[int, str, list[str], str]]:
    """All rules as (rank, label, keywords, regular expression)."""
    out = []
    for line in _LICENSES.strip().splitlines():
        label, name, keyword, page = (part.strip() for part in line.split(" | "))
        hosts = [p.split("/")[0].replace("\\.", ".") for p in page.removeprefix("(?:").removesuffix(")").split("|")]
        out += [(0, label, ["spdx-license-identifier"], rf"spdx-license-identifier:\s*{label.replace('.', chr(92) + '.')}(?:-only|-or-later)?\b"),
                (1, label, hosts, rf"(?:https?://)?(?:www\.)?{page}"),
                (2, label, keyword.split(","), rf"\b{_words(name)}(?![0-9a-z])")]
    return out + [(3, label, [keyword], rf"\b{_words(name)}\b") for label, name, keyword in _FAMILIES]


def any_rule(table: list[tuple[int, str, list[str], str]]) -> list[str]:
    """Pieces of text (in small letters) without all of which a text meets no rule: "licen" for the
    rules whose every match holds it, the keywords of the others."""
    pieces = {"licen"}
    for _, _, keywords, pattern in table:
        fixed, before = pattern, None
        while fixed != before:
            # Groups may be optional or hold alternatives.
            fixed, before = re.sub(r"\(\?[:!][^()]*\)\??", "|", fixed), fixed
        if "licen" not in fixed:
            pieces.update(keywords)
    return sorted(p for p in pieces if not any(q in p for q in pieces - {p}))


def _phrase(phrase: str) -> str:
    return rf"(?i)(?<!{_LETTER}){phrase.replace(' ', _GAP + '+')}(?!{_LETTER})"


def _detections(text: Column, rule: Column) -> Column:
    """All places that one rule matches, as (start, stop, rank, label) in characters."""
    pattern = F.concat(F.lit("(?i)"), rule["pattern"])
    hits = F.arrays_zip(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("hit"),
                        F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    none = F.array().cast("array<struct<start:int,stop:int,rank:int,label:string>>")

    def step(state: Column, hit: Column) -> Column:
        start = state["at"] + hit["gap"]
        stop = start + F.coalesce(hit["hit"], F.lit(0))
        return F.struct(stop.alias("at"), F.when(hit["hit"].isNull(), state["found"]).otherwise(F.array_append(
            state["found"], F.struct(start.alias("start"), stop.alias("stop"), rule["rank"].alias("rank"), rule["label"].alias("label"))))
            .alias("found"))
    return F.aggregate(hits, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])


def _unsuppressed(found: Column) -> Column:
    """Detections that lie in none of the same or a higher rank.  They are visited by start, the longer
    first, and each rank remembers how far its detections reach."""
    ranks = range(len(_RANKS))
    order = F.array_sort(F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["stop"]).alias("back"), d["rank"].alias("rank"),
                                                                d["label"].alias("label"))))

    def step(state: Column, d: Column) -> Column:
        stop = -d["back"]
        inside = F.lit(False)
        for r in ranks:
            inside = inside | ((d["rank"] >= r) & (state[f"r{r}"] >= stop))
        reach = [F.when(d["rank"] == r, F.greatest(state[f"r{r}"], stop)).otherwise(state[f"r{r}"]).alias(f"r{r}") for r in ranks]
        kept = F.struct(d["start"].alias("start"), stop.alias("stop"), d["rank"].alias("rank"), d["label"].alias("label"))
        return F.struct(*reach, F.when(inside, state["kept"]).otherwise(F.array_append(state["kept"], kept)).alias("kept"))
    start = F.struct(*[F.lit(-1).alias(f"r{r}") for r in ranks],
                     F.array().cast("array<struct<start:int,stop:int,rank:int,label:string>>").alias("kept"))
    return F.aggregate(order, start, step, lambda s: s["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with the licenses that each whole text names.

    New columns: ``n_words``; ``n_base``, the places of ``PHRASES``, with ``first_word`` and
    ``last_word``, the word positions (from 0) of the first and last of them;
    ``base_labels``; ``detections``, the unsuppressed matches of all rules as (start,
    stop, rank, label); ``labels``, the distinct labels of both; and ``score``, how exact
    the best match is (0 without any).  A null text counts as empty.
    """
    text, words = F.col("__text"), _LETTER + "+"
    any_phrase = "(?:" + "|".join(_phrase(p).removeprefix("(?i)") for p, _ in PHRASES) + ")"
    known = rules()
    table = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.array(*map(F.lit, keywords)).alias("keywords"), F.lit(pattern).alias("pattern"))
                      for rank, label, keywords, pattern in known])
    small = F.lower(text)
    gate = F.lit(False)
    for piece in any_rule(known):
        gate = gate | F.contains(small, F.lit(piece))
    none = F.array().cast("array<struct<start:int,stop:int,rank:int,label:string>>")
    read = docs.withColumn("__text", F.coalesce(F.col("text").cast("string"), F.lit(""))).withColumns({
        "n_words": F.regexp_count(text, F.lit(words)).cast("long"),
        "__small": F.when(gate, small)})
    met = F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(F.col("__small"), k)))
    read = read.withColumn("__found", F.when(F.col("__small").isNull(), none).otherwise(
        F.flatten(F.transform(met, lambda r: _detections(text, r)))))
    licensed = F.contains(F.col("__small"), F.lit("license"))
    counts = [F.when(licensed, F.regexp_count(text, F.lit(_phrase(p)))).otherwise(0) for p, _ in PHRASES]
    read = read.withColumn("__counts", F.array(*counts)).withColumn("detections", _unsuppressed(F.col("__found")))
    places = F.aggregate("__counts", F.lit(0), lambda a, n: a + n)

    def before(prefix: str) -> Column:
        return F.when(F.col("n_base") > 0, F.regexp_count(F.regexp_extract(text, f"(?is)^({prefix}){any_phrase}", 1), F.lit(words)).cast("long"))
    base = F.array_compact(F.array(*[F.when(F.col("__counts")[i] > 0, label) for i, (_, label) in enumerate(PHRASES)]))
    score = F.array_max(F.concat(F.array(F.when(F.col("n_base") > 0, _RANKS[3][1]).otherwise(0.0)), F.transform(
        "detections", lambda d: F.element_at(F.array(*[F.lit(s) for _, s in _RANKS]), d["rank"] + 1))))
    return read.withColumn("n_base", places.cast("long")).withColumns({
        "first_word": before(".*?"), "last_word": before(".*"), "base_labels": F.array_join(F.array_sort(base), ","),
        "labels": F.array_join(F.array_sort(F.array_union(base, F.transform("detections", lambda d: d["label"]))), ","),
        "score": score}).drop("__text", "__small", "__found", "__counts")

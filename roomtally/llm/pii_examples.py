"""Synthetic training data for the PII tagger, for teams without their own labelled data yet.

All names, numbers and credentials are randomly generated; none is real personal data.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template syntax: <kind:...> labels a span and {a|b} is a random choice. # is a digit, ^ an
# uppercase letter, and $name a value from _generate_slot_value.
_PII_TEMPLATES = (
    "{Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra}{.|} <name:$Word{| $Word}>",
    "{Herr|Frau|Monsieur|Madame|Señor|Señora} <name:$Word{| $Word}>",
    "{my name is|Name:|Surname:} <name:$Word $Word>",
    "<address:{#|##|###|####} $Word {Street|Avenue|Road|Lane|Boulevard|Drive}>",
    "{|call |phone: |Tel. }<phone:{(###) ###-####|###-###-####|###.###.####|0### ### ####}>",
    "<phone:{+# (###) ###-####|+## ## #### ####|+## ### #######|+#-###-###-####}>",
    "{|SSN |ssn: }<id_number:###-##-####>",
    "{passport|Passport|passport no.} <id_number:{^########|^^#######}>",
    "{IBAN|IBAN:|iban} <id_number:{^^####################|^^## #### #### #### #### ##}>",
    "{password|passwd|pwd|secret|token|api_key|PASSWORD}{=|: | = }<secret:{$hex|$key}>",
    '{password|secret|token|api_key|access_token}{=|: | = }"<secret:{$hex|$key}>"',
    "{|key }<secret:$KEY>",
)
_NON_PII_TEMPLATES = (
    "{#|##|###|####|#####|######|########|#.#|##.##|#,###|##%|(####)|(#)|#.|##. ####}",
    "{####-##-##|##/##/####|##.##.####|##:##|####-####|##-##|###-###|### ###|## ## ##}",
    "{v#.#.#|#.##.#|Version #.#|$Word-#.#|^^^-#-$Word|$word#|^#|^^^###|$word-$word|$Word-$Word}",
    "{#############|################|#### #### #### ####|###.###.#.##|##.##.###.###}",
    "{$word.##@$word#.$word.com|$word@$word.org|https://$word.com/$word|$word.$Word}",
    "{commit|sha256:|checksum|id =|} $hex",
    '$word{=|: | = }{$word|###|"$word"|"$Word $word"|$Word}',
    "{$Word $Word|$Word $Word $Word|(c) #### $Word $Word|#### $Word|## $Word $Word|^^^ $Word}",
    "{password|secret|token|key|name|phone|call|passport|street|road|drive|lane} $word",
    "{$word|$Word|$word.} {is|Is|my|no}{|.|,} $Word{| $word| $Word}",
    "{$word$word$word|$WORD$WORD$WORD|$Word$word$word|$WORD$WORD}",
)
_COMMON_WORDS = (
    "the of and to a in is my no for on at de la el en der die und le les".split()
)
_WORD_STYLES = ("$word",) * 10 + (
    "$Word",
    "$WORD",
    "$WORD{|,|.}$marks",
    "{$word|$Word}{|,|.}$marks",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate labelled lines of filler text, PII and hard negatives for ``fit_tagger``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)])
    )


def _generate_example(rng: random.Random) -> dict:
    style = rng.choice(_WORD_STYLES)
    parts = [style + "{||||||,|. $Word}" for _ in range(rng.randint(0, 7))]
    if rng.random() < 0.08:
        parts.insert(rng.randint(0, len(parts)), _generate_heading(rng))
    for templates in (_PII_TEMPLATES, _NON_PII_TEMPLATES):
        if rng.random() < 0.7:
            parts.insert(
                rng.randint(0, len(parts)), rng.choice(templates) + "{||||,|.}"
            )
    template = "{|$Word |$Word }" + " ".join(parts) + "{|.}"
    template = re.sub(
        r"\{(.*?)\}", lambda match: rng.choice(match[1].split("|")), template
    )
    annotated = re.sub(
        r"[#^]|\$[A-Za-z]+", lambda match: _generate_slot_value(match[0], rng), template
    )

    text, spans = "", []
    for plain_text, kind, value in re.findall(r"([^<]*)(?:<(\w+):(.*?)>)?", annotated):
        text += plain_text + value
        if kind:
            spans.append(
                {"kind": kind, "start": len(text) - len(value), "end": len(text)}
            )
    return {"text": text, "spans": spans}


def _generate_heading(rng: random.Random) -> str:
    """Generate a long run of capitalised words as a hard negative for person names."""
    word = rng.choice(
        ["$Word", _generate_slot_value("$Word", rng), rng.choice(_COMMON_WORDS).title()]
    )
    return " ".join([word] * rng.randint(4, 30))


def _generate_slot_value(slot: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    match slot:
        case "#":
            return rng.choice(string.digits)
        case "^":
            return rng.choice(string.ascii_uppercase)
        case "$hex":
            return random_string(string.digits + "abcdef", 12, 40)
        case "$key":
            return random_string(string.digits + string.ascii_letters, 8, 32)
        case "$KEY":
            return random_string(string.digits + string.ascii_uppercase, 18, 24)
        case "$marks":
            return random_string(" ", 0, 1) + rng.choice(
                "!?|*&%$#~=+-:;"
            ) * rng.randint(1, 3)
    is_common = rng.random() < 0.3
    word = (
        rng.choice(_COMMON_WORDS)
        if is_common
        else random_string(string.ascii_lowercase, 1, 11)
    )
    return {"$word": word, "$Word": word.capitalize(), "$WORD": word.upper()}[slot]

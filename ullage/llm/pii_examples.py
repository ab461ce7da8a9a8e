"""Generate labelled examples for an unlabelled corpus by injecting synthetic values into its text.

PII and hard negatives are injected the same way, so the model has to distinguish them by format and
context. None of the values is real; each is generated from a hash.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.llm.columns import TEXT, array_literal, valid_utf8_text
from ullage.llm.pii_candidates import luhn_sum

# The character set for each template placeholder. A trailing "!" is a card number's check digit,
# and anything after ">" is appended to the value but excluded from its span.
ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

_SPELLED_EMAILS = (
    "???? [at] ????? [dot] com|???.????(at)?????.org|????é??@?????.fr|??? @ ????.net"
)
_IPV6_ADDRESSES = "2###:~~~~:~~~:~~~~:~~~~:~~:~~~~:~~~~|2###:~~~::~~~~:~|fe80::~~~~"
_CARD_NUMBERS = (
    "4###.####.####.###!|5### #### #### ###!|37## ###### ####!|4##############!"
)
_PHONES = "(%##) %##-####|%##-%##-####|%##.%##.####|1-8##-%##-####|0% ## ## ## ##|0%# #### ####"
_BARE_NUMBERS = "%##%######|%##-####|%## ### ###|%## %## ####|0###/#######"
_DATES = "20##-0#-1#|0#.0#.19##|1#/0#/20##|19##-20##|(19##) %#-%##|20##-0#-1# ##"
_HEX_STRINGS = "|".join("~" * length for length in (18, 32, 40, 64))

# Each entry is (PII kind or None for hard negatives, value formats, prefixes that may be empty).
PII_TEMPLATES = (
    ("email", _SPELLED_EMAILS, "|email |Kontakt: "),
    ("email", "?????? at ????? dot com|???.???? at ???? dot co dot uk", "|write to "),
    ("email", "?????.???? at ??????.com|????? at ?????.de", "email: |contact "),
    (None, "????? at ??????.com|??????? at ???.??????.org|???? at ##.##", "|see "),
    ("ip", _IPV6_ADDRESSES, "|host "),
    ("ip", "1##[.]##[.]#[.]1##|%#.1##.##[.]##", "|IP: "),
    (None, "##:##:##|#:##:##|#:#:#|???::~~~|%#.#.%###.###|9##.##.#.7##", "|build "),
    ("card", _CARD_NUMBERS, "|card |Visa: |12 "),
    ("card", "4### #### #### ###!> ## ##|5##############!> ##/## ###", "|card |Visa: "),
    (
        None,
        "%### #### #### ####|%###############|978-#-###-#####-#",
        "|tracking |ISBN ",
    ),
    (
        None,
        "|".join(["%#" * 11, "%#" * 40, "%### " * 6 + "#", "%# " * 12 + "#"]),
        "|or ",
    ),
    ("phone", _PHONES, "|or |call |Tel: |téléphone "),
    ("phone", _BARE_NUMBERS, "phone |Telefon: |call me on |móvil "),
    (None, _BARE_NUMBERS, "|or |order |serial no. "),
    (None, "%##-%##-####|###-##-####", "part |invoice |SKU: "),
    (None, _DATES, "|date: "),
    (None, "% ### ###|%#.###.###|#.########|%# %# %# %# %#|%###|%#|+# ###", "|total "),
    ("national_id", "%##-##-####", "|SSN |social security: "),
    ("national_id", "%## ## ####", "SSN: |tax id "),
    (None, "%## ## ####", "|ref "),
    ("secret", f"AKIA{'&' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}", "|or |key: "),
    ("secret", f"{_HEX_STRINGS}|{'*' * 24}#", 'password=|token = "|api_key: |Bearer '),
    ("secret", "^?????##|????#^^#??|??????#", 'password=|pwd = "|Passwort: '),
    (
        None,
        f"{_HEX_STRINGS}|~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
        "|commit |sha256=|id: ",
    ),
    (None, "???????|^????????|//??????.com/????", "note: |mode=|password: |https:"),
    (
        None,
        "?????_??????_20##_??|^^^^^^^^^^^^^^^^#|????-??????-?????-%|??????#",
        "|name=",
    ),
)


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text`` with labelled PII ``spans`` (kind, start, end).

    Each value is surrounded by the start of a document, stripped of non-letters so that it cannot
    contain PII itself. Examples with no matching document have no surrounding context.
    """
    templates = array_literal(
        [
            {"kind": kind, "shape": value_format, "lead_in": prefix, "trail": suffix}
            for kind, formats, prefixes in PII_TEMPLATES
            for value_format, _, suffix in (
                fmt.partition(">") for fmt in formats.split("|")
            )
            for prefix in prefixes.split("|")
        ],
        "struct<kind string, shape string, lead_in string, trail string>",
    )
    snippet = F.regexp_replace(F.left(valid_utf8_text(), F.lit(48)), r"\P{L}+", " ")
    contexts = (
        docs.select(snippet.alias("prose"))
        .groupBy(F.pmod(F.xxhash64("prose"), F.lit(num_examples)).alias("id"))
        .agg(F.min("prose").alias("prose"))
    )
    examples = (
        docs.sparkSession.range(num_examples)
        .join(contexts, "id", "left")
        .withColumn("template", templates[F.col("id") % F.size(templates)])
        .select("id", F.ifnull("prose", F.lit("")).alias("prose"), "template.*")
        .withColumn("value", _fill_template("shape", seed))
        .withColumn("trail", _fill_template("trail", seed))
        .withColumn("value", _with_check_digit(F.col("value")))
    )
    left_context = F.concat_ws(" ", "prose", "lead_in")
    span = F.struct(
        "kind",
        F.length(left_context).alias("start"),
        (F.length(left_context) + F.length("value")).alias("end"),
    )
    return examples.select(
        F.concat(left_context, "value", "trail", F.lit(" "), "prose").alias(TEXT),
        F.when(F.isnotnull("kind"), F.array(span)).otherwise(F.array()).alias("spans"),
    )


def _fill_template(template_col: str, seed: int) -> Column:
    alphabets = F.create_map(
        *(F.lit(text) for pair in ALPHABETS.items() for text in pair)
    )

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        alphabet = F.coalesce(alphabets[symbol], symbol)
        hash_value = F.hash(F.lit(seed), "id", template_col, index)
        return F.substring(alphabet, F.pmod(hash_value, F.length(alphabet)) + 1, 1)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(template_col, F.lit("."), 0), fill_placeholder
        ),
        "",
    )


def _with_check_digit(value: Column) -> Column:
    check_digit = F.pmod(-luhn_sum(F.replace(value, F.lit("!"), F.lit("0"))), F.lit(10))
    card_number = F.replace(value, F.lit("!"), check_digit.cast("string"))
    return F.when(value.endswith("!"), card_number).otherwise(value)

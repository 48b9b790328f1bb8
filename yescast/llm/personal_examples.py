"""Synthetic training data for the personal data tagger, for use until a team has its own labelled texts.

All names, addresses, numbers and keys are randomly generated. The tagger's only features are token shapes and
cue words, so random strings train it as well as real words would.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from yescast.runtime import create_local_df

EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind string, start bigint, end bigint>>"
)

# Cue words that indicate personal data or a harmless look-alike, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora",
    "greeting": "dear regards sincerely signed",
    "name": "name named surname nombre",
    "street": "street avenue road lane drive boulevard square",
    "way": "rue calle avenida",
    "secret": "token password passwd secret key api_key apikey access_token bearer",
    "phone": "phone tel telephone call mobile fax",
    "account": "card account iban visa",
    "identity": "ssn passport",
    "harmless": "version isbn order page commit checksum sha1 sha256 md5 chapter",
}

# Templates where [kind:...] marks personal data. <cue> is a word from that CUES group; <Cue> is its capitalised form.
# {Word} and {word} are random words, {hex}, {key} and {KEY} random strings, # is a digit and ^ an uppercase letter.
PATTERNS = """
    <Title>. [name:{Word}]
    <Title>. [name:{Word} {Word}]
    <Title> [name:{Word} {Word}]
    <Greeting> [name:{Word} {Word}],
    <Greeting>, [name:{Word} {Word}]
    my <name> is [name:{Word} {Word}]
    <Name>: [name:{Word} {Word}]
    [address:## {Word} <Street>]
    [address:### {Word} <Street>]
    [address:#### {Word} {Word} <Street>]
    [address:## <way> {Word}]
    <secret> = "[secret:{hex}]"
    <secret> = "[secret:{key}]"
    <SECRET> = "[secret:{HEX}]"
    <SECRET>=[secret:{key}]
    <secret>=[secret:{hex}]
    <Secret>: [secret:{key}]
    <Secret> [secret:{key}]
    [secret:{key}]
    [secret:{KEY}]
    <secret>: [secret:{Word}##{word}]
    <phone> [local_phone:(###) ###-####]
    [local_phone:(###) ###-####]
    [local_phone:###-###-####]
    [local_phone:+# (###) ###-####] ###.##.###.#
    [local_phone:+# (###) ###-####] [account:################]
    <Phone>: [local_phone:0### #######]
    <phone> [local_phone:###-####]
    [account:################]
    [account:################] [account:################]
    ###.##.###.# [account:################] ##.###.#.##
    ^^^^^!! [account:################]!! ^^!!
    [account:#### #### #### ####]
    [account:####-####-####-####]
    <account> [account:##########]
    <ACCOUNT> [account:^^####################]
    [id_number:###-##-####]
    <IDENTITY>: [id_number:###-##-####]
    <identity> [id_number:^########]
""".strip().splitlines()

HARD_NEGATIVES = """
    {Word} {Word}
    {Word} {Word} {Word} {Word} {Word}
    the ^^^ {Word} {Word} {Word}, <harmless> #.
    {Word} {Word}, <Harmless> #.#.
    ^^ ^^-^^ #.#
    ^^^^^!! ^^^!! ^^^^^^^^^^^^!!
    {word}$$$ {word}%%% | {Word} | {word}
    {word}{word}{word}{word}
    {Word}{word}{word}{word}
    is {Word} {Word}
    <title>. {Word}
    <title> {word}
    <Title> {word}
    <greeting>. {Word}
    <Greeting> {word}
    <name>. {Word}
    <name> is {word}
    {Word} <street>
    <way> {Word}
    <secret> {word}
    <secret>. {Word}
    <phone> {word}
    <account> {word}
    <identity> {word}
    <harmless> {hex}
    <harmless> ##########
    <HARMLESS> ###-#-##-######-#
    {word} = "{word}"
    ## {word}
    ### {Word}
    in #### {Word} {Word}
    ####-##-##
    ####-####
    (####)
    ##:##
    #,###.##
    ######
    # ## ## ###
    ###.##.###.#
    {word}.##@{word}.{word}
""".strip().splitlines()

_FILLERS = ["{word}"] * 5 + ["{Word}"] * 2 + ["of", "the", "Of", "The", "I"]
_SEPARATORS = [" "] * 6 + [", ", ". ", ".\n", "\n"]


def create_synthetic_examples(
    spark: SparkSession, n_rows: int = 4000, seed: int = 42
) -> DataFrame:
    """Create a DataFrame of short synthetic texts labelled with personal data spans."""
    return create_local_df(spark, generate_example_rows(n_rows, seed), EXAMPLES_SCHEMA)


def generate_example_rows(n_rows: int, seed: int) -> list[tuple[str, list[dict]]]:
    """Generate (text, spans) rows by cycling through positive and hard negative templates, padded with random words."""
    rng = random.Random(seed)
    templates = PATTERNS + HARD_NEGATIVES
    rows = []
    for row_idx in range(n_rows):
        prefix = "".join(
            rng.choice(_FILLERS) + rng.choice(_SEPARATORS)
            for _ in range(rng.randint(0, 4))
        )
        suffix = "".join(
            rng.choice(_SEPARATORS) + rng.choice(_FILLERS)
            for _ in range(rng.randint(0, 4))
        )
        template = (
            prefix
            + templates[row_idx % len(templates)].strip()
            + suffix
            + rng.choice(["", "."])
        )
        text, spans = "", []
        for kind, pii_template, plain_template in re.findall(
            r"\[(\w+):([^]]+)]|([^[]+)", template
        ):
            segment = re.sub(
                r"<\w+>|{\w+}|[#^]",
                lambda match: _fill_slot(match[0], rng),
                pii_template or plain_template,
            )
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(segment)}
                )
            text += segment
        rows.append((text, spans))
    return rows


def _fill_slot(slot: str, rng: random.Random) -> str:
    name = slot.strip("<>{}")
    if slot in "#^":
        return rng.choice(string.digits if slot == "#" else string.ascii_uppercase)
    if slot == "{key}":
        prefix = rng.choice(["", "K", "sk-", "key_"]) + rng.choice(string.digits)
        return prefix + "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
        )
    if slot == "{KEY}":
        characters = rng.choices(
            string.ascii_uppercase, k=rng.randint(16, 24)
        ) + rng.choices(string.digits, k=2)
        return "".join(rng.sample(characters, len(characters)))
    if slot.startswith("<"):
        word = rng.choice(CUES[name.lower()].split())
    elif name.lower() == "hex":
        word = "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64])))
    else:
        word = "".join(
            rng.choices(
                string.ascii_lowercase + "aeaeéü", k=rng.randint(1 + name.istitle(), 10)
            )
        )
    return (
        word.upper()
        if name.isupper()
        else word.capitalize() if name.istitle() else word
    )

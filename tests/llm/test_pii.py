"""All names, addresses and numbers in this module are synthetic test data."""

import ipaddress
import re

import pytest
from pyspark.sql.functions import col

from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_text,
    table,
    with_extra_columns,
)
from tracegap.llm import queries
from tracegap.llm.pii import entities, replace_personal_data, surrogates
from tracegap.llm.pii.names import GIVEN_NAMES, HONORIFICS

TEXT_WITHOUT_PII = "Version 1.2.3.4.5 of Apache Spark, pi 3.141592653589793, 2024-01-02, 300.1.1.1, a@b, Anna"
PII_EXAMPLES = {
    "email": "Jo.Ek7@Post.example.org|jo.ek7@post.example.org|иван@post.example.org",
    "phone": "+1 (202) 555-0143|202.555.0143|+49 30 5550 1234",
    "card": "4111 1111 1111 1111|4111111111111111|4111111111111112",
    "other": "192.0.2.1|192.0.2.2|000-12-3456",
    "iban": "DE89 3704 0044 0532 0130 00|DE89370400440532013000|GB82 WEST 1234 5698 7654 32",
    "ipv6": "2001:db8::a1|2001:0DB8:0:0:0:0:0:00A1|2001:db8::a1:0|2001:db8::|fe80::1",
    "code": "Face::add at 12:30:45, DE12 and DE89370400440532013000FF",
    "latin": "Anna Berg|Dr. Berg|Anna|Peter Berg|Bergen",
    "elsewhere": "Mrs Berg|192.0.2.1",
    "cyrillic": "Ольга Петрова|Иван Петров",
    "greek": "Νίκος Παπαδάκης",
    "unusual": "Dr. MaRia Nguyễn|" + "|".join(f"{name} Ek" for name in GIVEN_NAMES[0]),
    "sentence": "Thanks Peter The report is late. The end.",
    "numbers": "ts=1700000000000 ISBN 9780306406157 us=1700000000000000",
    "short cards": "378282246310005|card no. 1234567890123",
    "titled": "Mrs Ingrid Olsen|Mr Olaf Olsen|Госпожа Зоя Белова",
    "capitals": "Anna Berg wrote. BERG agreed. The berg melted.",
    "forms": "Dr. Ludwig van Beethoven|John F. Kennedy|JOHN SMITH|Smith, John|Kevin Smith",
    "plain word": "Peter Report|the report|a report|Mr Baker|the baker|a baker",
    "networks": "10.0.0.1|192.168.1.7|172.20.3.4|127.0.0.1|8.8.8.8",
    "phones": "|".join(f"(202) 555-01{number:02d}" for number in range(100)),
    "clean": TEXT_WITHOUT_PII,
    "empty": "",
    "null": None,
    "long": generate_text(1, 100_000) + "|192.0.2.1" * 3000,
}


def layout(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def is_valid_card(number):
    products = [int(digit) * (1 + n % 2) for n, digit in enumerate(reversed(number))]
    return sum(product // 10 + product % 10 for product in products) % 10 == 0


@pytest.fixture(scope="module")
def result(cramped_spark):
    rows = [(None, text, name) for name, text in PII_EXAMPLES.items()] * 2
    df = with_extra_columns(
        documents(cramped_spark, rows), "n_replaced", "_found", "kind"
    )
    return replace_personal_data(df, "a made-up key").collect()


@pytest.fixture(scope="module")
def replaced(result):
    return {row.lang: row.text.split("|") for row in result if row.text}


def test_emails_preserve_format_script_and_shared_domain(replaced):
    mixed_case, lowercase, cyrillic = replaced["email"]
    assert (
        layout(mixed_case) == "Aa.Aa9@Aaaa.aaaaaaa.aaa"
        and mixed_case.lower() == lowercase
    )
    assert (
        "jo.ek7" not in lowercase
        and "example" not in lowercase
        and lowercase.endswith(".org")
    )
    assert re.fullmatch("[а-я]{4}@" + lowercase.split("@")[1], cyrillic)


def test_numbers_preserve_format_and_map_consistently_across_formats(replaced):
    for name in ("phone", "card"):
        assert layout("|".join(replaced[name])) == layout(PII_EXAMPLES[name])
        assert not set(replaced[name]) & set(PII_EXAMPLES[name].split("|"))
    international, national, german = (
        re.sub(r"\D", "", phone) for phone in replaced["phone"]
    )
    assert international == "1" + national and german.startswith("49")
    spaced, compact, invalid = replaced["card"]
    assert spaced.replace(" ", "") == compact != invalid and compact.startswith("4")
    assert is_valid_card(compact) and not is_valid_card(invalid)
    first_ip, second_ip, ssn = replaced["other"]
    assert (
        len(
            {
                ipaddress.IPv4Address(a)
                for a in (first_ip, second_ip, "192.0.2.1", "192.0.2.2")
            }
        )
        == 4
    )
    assert layout(ssn) == "999-99-9999" and ssn not in PII_EXAMPLES["other"]


def test_ibans_preserve_country_code_and_format_with_valid_checksum(replaced):
    assert layout("|".join(replaced["iban"])) == layout(PII_EXAMPLES["iban"])
    spaced, compact, british = (iban.replace(" ", "") for iban in replaced["iban"])
    assert spaced == compact and (compact[:2], british[:2]) == ("DE", "GB")
    for iban in (compact, british):
        assert iban[4:] not in PII_EXAMPLES["iban"].replace(" ", "")
        assert (
            int("".join(str(int(digit, 36)) for digit in iban[4:] + iban[:4])) % 97 == 1
        )


def test_compressed_and_expanded_ipv6_addresses_map_consistently(replaced):
    original_ips = list(map(ipaddress.IPv6Address, PII_EXAMPLES["ipv6"].split("|")))
    surrogate_ips = list(map(ipaddress.IPv6Address, replaced["ipv6"]))
    assert (
        surrogate_ips[0] == surrogate_ips[1]
        and len(set(surrogate_ips) - set(original_ips)) == len(set(original_ips)) == 4
    )
    assert (
        replaced["ipv6"][1] == replaced["ipv6"][0].upper()
        and surrogate_ips[-1].is_link_local
    )


def test_names_map_consistently_within_and_across_documents(replaced):
    female_name, titled_name, given_only, male_name, city = replaced["latin"]
    given, family = female_name.split()
    assert (
        given in set(GIVEN_NAMES[0]) - {"Anna"}
        and family != "Berg"
        and layout(family) == "Aaaa"
    )
    assert (titled_name, given_only, male_name.split()[1], city) == (
        f"Dr. {family}",
        given,
        family,
        "Bergen",
    )
    assert male_name.split()[0] in set(GIVEN_NAMES[1]) - {"Peter"}
    assert replaced["elsewhere"] == [f"Mrs {family}", replaced["other"][0]]


def test_names_preserve_gender_and_script(replaced):
    (female_given, female_family), (male_given, male_family) = (
        name.split() for name in replaced["cyrillic"]
    )
    assert female_given in set(GIVEN_NAMES[2]) - {"Ольга"} and male_given in set(
        GIVEN_NAMES[3]
    ) - {"Иван"}
    assert (
        re.fullmatch("[А-Я][а-я]{3}ов", male_family)
        and female_family == male_family + "а" != "Петрова"
    )
    given, family = replaced["greek"][0].split()
    assert given in set(GIVEN_NAMES[5]) - {"Νίκος"} and re.fullmatch(
        "[Α-Ω][α-ω]+ης", family
    )


def test_given_name_mapping_is_one_to_one_and_case_insensitive(replaced):
    (_, given, family), *others = (name.split() for name in replaced["unusual"])
    name_mapping = dict(zip(GIVEN_NAMES[0], (name for name, _ in others)))
    assert (
        sorted(name_mapping.values()) == sorted(name_mapping)
        and given.title() == name_mapping["Maria"]
    )
    assert re.fullmatch("[A-Z][a-z]{5}", family)


def test_common_words_adjacent_to_names_are_unchanged(replaced):
    peter_surrogate = replaced["latin"][3].split()[0]
    assert replaced["sentence"] == [
        f"Thanks {peter_surrogate} The report is late. The end."
    ]
    name, *others, titled_name, _, _ = replaced["plain word"]
    assert [name, *others] == [f"{peter_surrogate} Report", "the report", "a report"]
    assert re.fullmatch("Mr (?!Baker)[A-Z][a-z]{4}", titled_name)


def test_unknown_given_name_surrogate_matches_honorific_gender_and_script(replaced):
    for name, pool in zip(replaced["titled"], GIVEN_NAMES):
        assert set(name.split()[1].split("-")) <= set(pool)
    assert (
        replaced["titled"][0].split()[2] == replaced["titled"][1].split()[2] != "Olsen"
    )


def test_detects_names_with_initials_particles_commas_and_uppercase(replaced):
    given, family = replaced["latin"][0].split()
    assert replaced["capitals"] == [
        f"{given} {family} wrote. {family.upper()} agreed. The berg melted."
    ]
    with_particle, with_initial, uppercase, inverted, unknown_name = replaced["forms"]
    assert not re.search(
        "Ludwig|Beethoven|Kennedy|Kevin|Smith", " ".join(replaced["forms"])
    )
    (john_surrogate, initial, _), (_, smith_surrogate) = (
        with_initial.split(),
        unknown_name.split(),
    )
    assert (with_particle.split()[2], initial) == (
        "van",
        "F.",
    ) and john_surrogate != "John"
    assert (uppercase, inverted) == (
        f"{john_surrogate} {smith_surrogate}".upper(),
        f"{smith_surrogate}, {john_surrogate}",
    )


def test_phone_ip_and_card_surrogates_remain_valid(replaced):
    nanp_code = r"[2-9](?!11)\d\d"
    assert all(
        re.fullmatch(rf"\({nanp_code}\) {nanp_code}-\d{{4}}", phone)
        for phone in replaced["phones"]
    )
    networks = ["10.0.0.0/8", "192.168.0.0/16", "172.20.0.0/16", "127.0.0.0/8"]
    *private_ips, public_ip = map(ipaddress.IPv4Address, replaced["networks"])
    assert public_ip.is_global
    assert all(
        address in ipaddress.IPv4Network(net)
        for address, net in zip(private_ips, networks)
    )
    assert not set(replaced["short cards"]) & set(
        PII_EXAMPLES["short cards"].split("|")
    )
    assert is_valid_card(replaced["short cards"][0])


# Asterisks mark the ground-truth names. None of the given names appears in GIVEN_NAMES.
ANNOTATED_TEXT = """The report was written by *Oksana* *Tkachuk* and reviewed in March.
    *Tobias* *Lindqvist* said the Northern Line would close. *Lindqvist* declined to say when.
    Dear *Yusuf*, the Golden Gate photos are attached.
    Please contact *Nadia* *Haddad* at the Riverside Hospital.
    Ms. *Chiara* *Bellandi* flew to New York on Monday.
    Patient: *Gregor* *Halloran*, admitted to the Intensive Care Unit.
    Our director, *Wanjiru* *Kamau*, opened the Machine Learning course.
    The prize went to *Sigrid* *Halvorsen* of Trondheim University.
    *Dwight* K. *Mercer* bought a Volvo Amazon.
    I met *Hiroshi* *Yamamoto* at the World Cup.
    Prof. *Emeka* *Okonkwo* teaches Linear Algebra and Number Theory.
    *Renske* van der *Meulen* wrote about the Second World War.
    Hi *Bartek*, is Visual Studio installed?
    *Keiko* *Tanaka* and *Duncan* *Robertson* work for Acme Corporation.
    Herr *Waldemar* *Brandt* wohnt in Bad Homburg.
    *Imogen* *Fairweather*, who lives in Los Angeles, runs marathons.
    Signed: *Ravi* *Subramanian*
    Thanks, *Leila*. The Pacific Ocean was calm.
    *Zoltan* *Farkas* plays the cello.
    Apache Spark runs on Red Hat Linux. The United Nations met in San Francisco.
    We flew with British Airways to Madison Square Garden.""".splitlines()


def test_detects_unknown_names_with_high_precision_and_recall(spark):
    rows = [
        (doc_id, text.replace("*", "")) for doc_id, text in enumerate(ANNOTATED_TEXT)
    ]
    texts = dict(
        collect_sorted_rows(
            replace_personal_data(documents(spark, rows), "key"), "doc_id", "text"
        )
    )
    outcomes = [
        ("*" in annotated_word, word != annotated_word.replace("*", ""))
        for doc_id, text in enumerate(ANNOTATED_TEXT)
        for annotated_word, word in zip(
            text.split(), texts[doc_id].split(), strict=True
        )
    ]
    n_names, n_changed = map(sum, zip(*outcomes))
    assert outcomes.count((True, True)) >= 0.9 * max(n_names, n_changed)


def test_handles_edge_case_rows_and_leaves_text_without_pii_unchanged(result, replaced):
    assert (
        len(result)
        == 2 * len({(row.lang, row.text) for row in result})
        == 2 * len(PII_EXAMPLES)
    )
    unchanged = {
        row.lang: (row.text, row.pii_kinds) for row in result if row.n_replaced == 0
    }
    non_pii_cases = ("clean", "code", "numbers", "empty", "null")
    assert unchanged == {name: (PII_EXAMPLES[name], []) for name in non_pii_cases}
    assert replaced["long"] == [
        generate_text(1, 100_000),
        *[replaced["other"][0]] * 3000,
    ]
    assert_columns_preserved(result, "_found", "kind")


def test_detects_each_pii_format_in_isolation(spark):
    pii_values = [
        *(
            value
            for kind in entities.ENTITY_PATTERNS
            for value in PII_EXAMPLES.get(kind, PII_EXAMPLES["other"]).split("|")
        ),
        *(f"{name} Ek" for pool in GIVEN_NAMES for name in pool),
        *(f"{title}{dot} O'Ek" for title in HONORIFICS for dot in ("", ".")),
        *(
            "1.2.3.4",
            "+4 1-2-3-4-5-6-7",
            "fcab::",
            "FDAB:A:B:C:D:E:F:A",
            "a" * 64 + "@example.org",
        ),
    ]
    non_pii_values = [
        TEXT_WITHOUT_PII,
        PII_EXAMPLES["code"],
        "a" * 65 + "@example.org",
        "Anna ek",
        "HAnna Ek",
        "x1.2.3.4",
    ]
    rows = [
        (None, text, value)
        for value in pii_values + non_pii_values
        for text in (value, f"é\n{value}, é")
    ]
    has_pii = entities.has_personal_data(col("text"), GIVEN_NAMES)
    matched_rows = documents(spark, rows).where(has_pii).collect()
    assert sorted(row.lang for row in matched_rows) == sorted(pii_values * 2)


def test_surrogates_are_deterministic_per_key(spark, replaced):
    entities_df = table(spark, "kind string, value string", [("ipv4", "192.0.2.1")])
    same_key_row, other_key_row = (
        surrogates.assign(entities_df, key, []).first()
        for key in ("a made-up key", "other")
    )
    assert same_key_row.surrogate == replaced["other"][0] != other_key_row.surrogate


def test_surrogates_stay_unique_and_exclude_real_values_under_collisions(spark):
    # This format has 80 possible surrogates and 30 are real values, so initial samples will collide.
    real_values = {consonant + vowel for consonant in "bcdfgh" for vowel in "aeiou"}
    entities_df = table(
        spark,
        "kind string, value string",
        [("family_name", name) for name in real_values],
    )
    mapping = dict(
        collect_sorted_rows(
            surrogates.assign(entities_df, "key", GIVEN_NAMES), "value", "surrogate"
        )
    )
    assert set(mapping) == real_values and len(
        set(mapping.values()) - real_values
    ) == len(real_values)


def test_empty_corpus_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, [])).collect() == []


def test_query_replaces_all_pii_without_python_udfs(
    spark, realistic_dir, given_rows, stored_plans
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    result = queries.pii_surrogates(spark, realistic_dir)
    texts = dict(collect_sorted_rows(result, "doc_id", "text"))
    pairs = set()
    for doc_id, text in given_rows("documents", "doc_id", "text"):
        assert pii_pattern.split(texts[doc_id]) == pii_pattern.split(text)
        pairs |= set(
            zip(
                pii_pattern.findall(text.lower()),
                pii_pattern.findall(texts[doc_id].lower()),
            )
        )
    real_values, surrogate_values = map(set, zip(*pairs))
    assert (
        len(real_values) == len(surrogate_values) == len(pairs) > 20
        and not real_values & surrogate_values
    )
    assert not any(
        "Python" in plan for plan in [*stored_plans, get_executed_plan(result)]
    )

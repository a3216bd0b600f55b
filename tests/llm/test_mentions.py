"""Names that are mentioned again, and further ways of writing phone numbers."""

import re

from hirescope.llm import privacy

# All names and numbers below are made up for the test.
TEXT = "Mr John Smith came. Later John Smith left; Mr Smith, or SMITH, called John. Frau Brown has brown shoes. Brown shoes."
PHONES = "call +33612345678 or 06 12 34 56 78 or +33 6 12 34 56 78, not 10 20 30 40 50"


def test_names_are_followed_through_a_document(spark):
    docs = spark.createDataFrame([(1, TEXT), (2, PHONES), (3, "Mr Smith wrote.")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in privacy.replace_entities(docs, b"key").collect()}
    first, family = re.match(r"Mr (\w+) (\w+) came", found[1].text).groups()
    assert {first, family}.isdisjoint({"John", "Smith"})
    assert found[1].text.startswith(f"Mr {first} {family} came. Later {first} {family} left; Mr {family}, or {family.upper()}, called {first}. Frau ")
    assert found[1].text.endswith(" has brown shoes. Brown shoes.") and "Frau Brown" not in found[1].text
    assert found[3].text == f"Mr {family} wrote."
    assert found[2].replaced == 3 and found[2].text.endswith(", not 10 20 30 40 50")
    assert re.match(r"call \+3\d{10} or 0\d( \d\d){4} or \+3\d \d( \d\d){4},", found[2].text)
    assert not re.search("612345678|12 34 56 78", found[2].text)

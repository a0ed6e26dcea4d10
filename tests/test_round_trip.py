"""Round trips: typed records rendered as feed lines decode back to the same values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from row_values import plain
from newsloom.operators import decode

# Text without any of the feed's delimiters.
TEXT = st.text(alphabet=st.characters(blacklist_characters="\t\n\r;#,:|<>", blacklist_categories=("Cs",)), max_size=12)
INT = st.integers(min_value=0, max_value=2**31 - 1)
QUARTER = st.integers(min_value=-4000, max_value=4000).map(lambda n: n / 4)


@st.composite
def records(draw):
    return {
        "stamp": draw(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(lambda d: d.replace(microsecond=0))),
        "number": draw(INT),
        "translated": draw(st.booleans()),
        "themes": draw(st.lists(st.tuples(TEXT.filter(bool), INT), max_size=5)),
        "names": draw(st.lists(st.tuples(TEXT, INT), min_size=1, max_size=5)),
        "amounts": draw(st.lists(st.tuples(QUARTER, TEXT, INT), max_size=4)),
        "tone": draw(st.tuples(*[QUARTER] * 6, INT)),
        "gcam": draw(st.lists(st.tuples(TEXT.filter(bool), QUARTER), min_size=1, max_size=8)),
    }


def render(r):
    fields = [""] * 27
    stamp = r["stamp"].strftime("%Y%m%d%H%M%S")
    fields[0] = f"{stamp}-{'T' if r['translated'] else ''}{r['number']}"
    fields[1] = stamp
    fields[8] = "".join(f"{t},{o};" for t, o in r["themes"])
    fields[23] = ";".join(f"{n},{o}" for n, o in r["names"])
    fields[24] = "".join(f"{a!r},{obj},{o};" for a, obj, o in r["amounts"])
    fields[15] = ",".join(repr(v) for v in r["tone"][:6]) + f",{r['tone'][6]}"
    fields[17] = ",".join(f"{k}:{v!r}" for k, v in r["gcam"])
    return "\t".join(fields)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(records(), min_size=1, max_size=20))
def test_rendered_records_decode_back(spark, batch):
    lines = spark.createDataFrame([("x.gkg.csv", render(r)) for r in batch], "file_name string, value string")
    rows = decode.decode_feed(lines).collect()
    for r, row in zip(batch, rows):
        assert plain(row["GkgRecordId"]) == (int(r["stamp"].strftime("%Y%m%d%H%M%S")), r["translated"], r["number"])
        assert row["V21Date"]["V21Date"] == r["stamp"]
        if r["themes"]:
            assert plain(row["V2EnhancedThemes"]) == [tuple(t) for t in r["themes"]]
        else:
            assert row["V2EnhancedThemes"] is None
        assert plain(row["V21AllNames"]) == [tuple(n) for n in r["names"]]
        if r["amounts"]:
            assert plain(row["V21Amounts"]) == [tuple(a) for a in r["amounts"]]
        else:
            assert row["V21Amounts"] is None
        assert plain(row["V15Tone"]) == tuple(r["tone"])
        assert plain(row["V2GCAM"]) == [tuple(g) for g in r["gcam"]]

"""Edge-case inputs that still conform to the table schemas. All data, including the corrupt files, is synthetic."""

import random
import zipfile
from datetime import datetime, timedelta

from tests.helpers import (
    make_download,
    make_response,
    make_page,
    make_survey_zip,
    make_zip,
)
from wavetally.sources.index_pages import LINK_TEXT
from wavetally.waves import LIST_COLUMNS

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "Unset",
    'a "quoted" | piped\r\nline',
    "back\\slash",
    "é",
    "é",
    "～",
    "\U0001f600",
]
_OPTIONS = [
    "Go",
    "go",
    " Go",
    "Go  ",
    "\tGo",
    " Go",
    "C++",
    "R",
    "",
    " ",
    "Unset",
    " Unset",
    "～",
    "\U0001f600",
]
_TITLES = [
    "Data scientist",
    " Machine learning specialist",
    "Datascientist",
    "Data or business analyst",
    " Data or business analyst",
    "Data scientist or machine learning specialist",
    "Engineer, data",
    "Data scientist",
    "Designer",
    "Un set",
    "",
]
_SINGLE_SELECT_ANSWERS = {
    "country": ["United States"] * 8
    + ["Peru"] * 4
    + ["united states", "United States ", *_EDGE_CASE_TEXTS],
    "company_size": _EDGE_CASE_TEXTS,
    "employment_status": _EDGE_CASE_TEXTS,
    "written_title": [*_EDGE_CASE_TEXTS, "data wizard", "Data Wizzard!", "x" * 20_001],
    "experience": [
        *(
            None,
            "",
            "8",
            " 8",
            "08",
            "10",
            "11",
            "010",
            "9" * 30,
            "١٢",
            "1",
            "4",
            "Less than 1 year",
        ),
        *(
            "Less than a year",
            "2 to 3 years",
            "9 to 10 years",
            "0-2 years",
            "3-5 years",
            "9-11 years",
            "12-14 years",
        ),
    ],
    "education": [
        *(
            None,
            "",
            "Masters",
            "Advanced",
            "Unset",
            "I prefer not to answer",
            "Master, but prefer not to answer",
        ),
        *(
            "Master's after a Bachelor's",
            "Doctoral, never completed",
            "Associate",
            "Other doctoral",
            "bachelor",
        ),
        *("Primary", "Secondary", "Some college", "Professional"),
    ],
    "study_status": [None, "", "Student", "student", "Yes, part-time", "yes", "No"],
    "annual_salary_usd": [
        *(
            None,
            None,
            None,
            0.0,
            -0.0,
            -45000.0,
            -0.004,
            0.005,
            1.005,
            1e-9,
            999.99,
            1000.0,
            1e6,
            1000000.01,
            2e15,
        ),
        *(50000.0, 50000.0, 50000.0, 50000.01, 62250.0, 999500.0, 12345678.905),
        *(40000.0 + 777.7 * n for n in range(30)),
    ],
    "feedback": _EDGE_CASE_TEXTS,
    "work_week_hrs": [None, 0.0, -0.0, 40.0, 37.125],
}
# Start of the hour skipped by New York's daylight saving transition in each year.
_DST_GAP_HOURS = {
    2017: datetime(2017, 3, 12, 2),
    2018: datetime(2018, 3, 11, 2),
    2019: datetime(2019, 3, 10, 2),
}


def _make_random_response(rng, year, respondent):
    def sample_multi_select(options):
        return (
            None
            if rng.random() < 0.15
            else rng.choice([";", "; "]).join(rng.choices(options, k=rng.randint(0, 4)))
        )

    submitted_at = _DST_GAP_HOURS[year] + timedelta(
        hours=rng.choice([-3, -1, 0, 0, 1, 21, 200]), seconds=rng.uniform(0, 3600)
    )
    multi_select = {
        name: sample_multi_select(_TITLES if name == "titles" else _OPTIONS)
        for name in LIST_COLUMNS
    }
    single_select = {
        name: rng.choice(values) for name, values in _SINGLE_SELECT_ANSWERS.items()
    }
    return make_response(
        year, respondent, submitted_at=submitted_at, **multi_select, **single_select
    )


def forms():
    """Generate responses with resubmissions, blanks, duplicates under other ids, and skew (a third are identical)."""
    rng, rows = random.Random(7), []
    for year in _DST_GAP_HOURS:
        rows += [
            _make_random_response(rng, year, rng.randint(-5, 250)) for _ in range(300)
        ]
        rows += [{**rows[-1], "respondent": 2**62 + offset} for offset in range(4)]
        rows += [
            make_response(year, -6),
            make_response(year, -6),
            make_response(year, 0, submitted_at=datetime(1969, 12, 31, 23, 59, 59, 5)),
        ]
    hot_key_row = make_response(
        2018,
        3001,
        country="United States",
        annual_salary_usd=50000.0,
        development_languages_used="Go;R",
    )
    rows += rng.choices(rows, k=40) + [hot_key_row] * 480
    rng.shuffle(rows)
    return rows


def make_downloads():
    questions_csv = (
        'Column,Text\nRespondent,Number?\nCountry,"Where,\n""exactly""?"\nDevType,NA\n'
    )
    valid_csv = "Respondent,Country,DevType\n1,United States,Data or business analyst\n2,Łódź,NA\n"
    malformed_csv = (
        "\r\nCountry,,Respondent,Country,Unnamed: 9,Pay_USD,IDE,Świat `x`.y,ConvertedComp,SubmittedAt,Age,Country\r\n"
        'United States,a,+7,"b\r\n\r\nb",c,1.,"NA",\\,4.2e4,2019-03-10 02:30:00,.5,z\r\n\r\n'
        'United States,,7.0, NA,na,-.5,"",x\\"y,"61,500",2019-02-30 00:00:00,1d\r\n'
        "1,2,3,4,5,6,7,8,9,10,11,12,13\r\n"
        '""\r\n,,,\r\n \r\n'
        "None,nan,1234567890123456789,#N/A,n/a,1e3,null,NULL, 48000,2019-03-04T09:05:00,Infinity\r\n"
        'Peru,,"8\n",,,,,\x85,1e,2019-03-04 24:00:00,NaN'
    )
    large_csv = "Respondent,Salary,Country\n"
    large_csv += "".join(
        f"{n},{n}00,United States{',x' * (n % 50 == 0)}\n" for n in range(2500)
    )
    uncompressed_zip = make_zip(
        [("survey_results_public.csv", valid_csv)], zipfile.ZIP_STORED
    )
    files = [
        ("survey_a_2019.zip", make_survey_zip(valid_csv, questions_csv), 1),
        ("survey_a_2019.zip", make_survey_zip(malformed_csv, questions_csv), 5),
        ("survey_a_2019.zip", make_survey_zip(valid_csv, questions_csv), 3),
        ("survey_a_2019.zip", make_survey_zip(valid_csv, questions_csv), 3),
        ("survey_b_2019.zip", make_survey_zip(valid_csv.encode(), questions_csv), 5),
        ("survey_c_2019.zip", make_survey_zip(valid_csv, questions_csv), 1),
        ("survey_c_2019.zip", make_survey_zip(valid_csv, questions_csv)[:-30], 1),
        ("survey_d_2019.zip", make_survey_zip("Respondent,Extra", "A,B,C\n1,2,3\n"), 9),
        (
            "survey_e_2019.zip",
            make_survey_zip(None, "A,B\nNA,x\nIDE\na,b,c\nIDE,\nUnnamed,y"),
            2,
        ),
        ("survey_f_2019.zip", uncompressed_zip.replace(b"United", b"Untied"), 2),
        ("survey_a_2018b_2018.zip", uncompressed_zip, 2),
        (
            "survey_survey_x.zip_2018",
            make_survey_zip(valid_csv, "A,B\nCountry,x\nRespondent,y\n,z\nMore,w\n"),
            2,
        ),
        (
            "survey_g_2018.zip",
            make_survey_zip(valid_csv, "A,B\nRespondent,x\nCountry,y,z\nDevType,w\n"),
            1,
        ),
        (
            "survey_h_2018.zip",
            make_survey_zip(f'Respondent,Feedback\n1,"{"long " * 40_000}"\n', "A,B"),
            1,
        ),
        ("2017", make_survey_zip(large_csv), 4),
        ("survey_i_2020.zip", make_survey_zip(malformed_csv), 4),
        ("survey_j_2020.zip", make_survey_zip(valid_csv, questions_csv), 4),
        ("survey_k_2016.zip", make_survey_zip("Only a header?"), 4),
        ("survey_l_2015.zip", make_survey_zip("", ""), 4),
        ("survey_m_2013.zip", make_zip([]), 4),
        (
            "survey_n_2014.zip",
            make_zip(
                [
                    ("2014 Survey Results/", ""),
                    ("2014 Survey Results.csv", valid_csv),
                    (
                        "2014 Survey Results/2014 Survey Responses.csv",
                        "How old are you?,How old are you?\n20,30\n",
                    ),
                    ("2013 Survey Results.csv", valid_csv),
                    ("Survey_Results_Schema.csv", questions_csv),
                ]
            ),
            4,
        ),
        ("survey_o_2019.zip", b"", 4),
        ("survey_p_2019.zip", b"<html>Not found</html>", 4),
        ("survey_q_2019.ZIP", make_survey_zip(valid_csv, questions_csv), 4),
        ("survey_r_2019\n.zip", make_survey_zip(valid_csv, questions_csv), 4),
        ("survey_s_٢٠١٩.zip", b"", 4),
        ("", b"", 4),
    ]
    return [make_download(index * 3, *file) for index, file in enumerate(files)]


def make_pages():
    def make_link(attributes, text=LINK_TEXT):
        return f"<a {attributes}>{text}</a>"

    valid_link = make_link('href="/get?id=a" data-year="2019"')
    near_miss_texts = (
        f" {LINK_TEXT}",
        f"{LINK_TEXT}\n",
        LINK_TEXT.lower(),
        f"<b>{LINK_TEXT}</b>",
        f"{LINK_TEXT}<br>",
    )
    invalid_years = (
        "",
        "data-year",
        'data-year="20 19"',
        "data-year=1234567890",
        "data-year=-1",
        "x-data-year=2019",
    )
    bodies = [
        None,
        "",
        valid_link
        + valid_link
        + make_link('href="/get?id=a" data-year=2018')
        + make_link('href="/get?id=old" data-year="2016"'),
        f"<A\nDATA-YEAR = ' 2019\t' HREF='/get?x=1&amp;id=b&id=&amp;ID=c#id=d'>{LINK_TEXT}</A >",
        make_link("href=/get?id=first&id=a%5F2018b data-year=2018")
        + make_link('href="?%69d=c+d%2B%C5%81%zz%" data-year=02019'),
        make_link('title="a > b" href="?id=x&#38;id=y&#x2d;z" data-year="&#50;020"'),
        make_link(
            'href="?id=e" data-year="2019"', "Download Full Data Set &#40;CSV&rpar;"
        ),
        "".join(
            make_link('href="?id=no" data-year="2019"', text)
            for text in near_miss_texts
        ),
        make_link('href="?id=no" data-year="2019"', LINK_TEXT.replace(" ", "&nbsp;"))
        + f"<abbr>{LINK_TEXT}</abbr>",
        f"<!-- {valid_link} --><SCRIPT>var x = '{valid_link}';</script ><p title='<!--'>1 < 2{valid_link}</p><style>{valid_link}</style>",
        f"<img alt='{valid_link}'>{valid_link}<!-- never closed {valid_link}",
        make_link('data-year="2019"')
        + make_link('href="/get#?id=f" data-year="2019"')
        + make_link('href="/id=g?uid=h&id" data-year=x'),
        "".join(make_link(f'href="?id=i" {year}') for year in invalid_years),
        make_link("""title='href="?id=decoy"' href="?id=j=k?l" data-year=2019"""),
        "<p>" * 20_000 + valid_link * 400,
    ]
    return [make_page(index, body, day=28 - index) for index, body in enumerate(bodies)]

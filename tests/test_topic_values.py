"""Every topic table of both archives on one hand-written page each, with the
values spelled out.  The pages are made up for the tests."""

import pytest

from geoprofile.plans import counties, zips
from tests.test_extraction import pages_df


def single(label, value):
    return f"<p><b>{label}:</b> {value}<br/></p>"


def table(local, state):
    return f"<table><tr><td>Here:</td><td>{local}</td></tr><tr><td>State:</td><td>{state}</td></tr></table>"


def chart(label, local, state, number=""):
    return f'<div><b>{label}:</b> {number}<div class="hgraph">{table(local, state)}</div></div>'


def beside(label, local, state):
    return f"<div><b>{label}:</b>{table(local, state)}</div>"


ZIP_PAGE = "\n".join([
    """<div><div class="alert"><a href="/city/Alpha-QA.html">Alpha, QA</a> <small>(62.6%)</small>
    <a href="/county/Delta_County-QA.html">Delta County, QA</a></div></div>""",
    single("Mar. 2016 cost of living index in zip code 00001", "94.2"),
    single("Estimated zip code population in 2016", "12,345"),
    single("Zip code population in 2010", "11,000"), single("Zip code population in 2000", "987"),
    single("Males", "6,000"), single("Females", "6,345"),
    single("High school or higher", "88.1%"), single("Bachelor's degree or higher", "30.2%"),
    single("Graduate or professional degree", "11.3%"), single("Unemployed", "5.4%"),
    single("Mean travel time to work (commute)", "24.5 minutes"),
    single("Never married", "30.1%"), single("Now married", "45.2%"), single("Separated", "2.3%"),
    single("Widowed", "6.4%"), single("Divorced", "16"),
    single("Land area", "31.9 sq. mi."), single("Water area", "0.1 sq. mi."),
    single("Population density", "387 people per square mile"),
    single("Houses and condos", "5,100"), single("Renter-occupied apartments", "1,700"),
    f'<div class="hgraph"><b>% of renters here:</b>{table("33.3%", "36.4%")}</div>',
    chart("Real estate property taxes paid for housing units in 2016", "0.7% ($1,450)", "0.8% ($1,600)"),
    single("Median real estate property taxes paid for housing units with mortgages in 2016", "$1,500 (0.6%)"),
    single("Median real estate property taxes paid for housing units with no mortgage in 2016", "$1,300 (0.9%)"),
    chart("Average Adjusted Gross Income (AGI) in 2012", "$51,001", "$52,002"),
    chart("Salary/wage", "$41,003", "$42,004"), chart("Net capital gain/loss in AGI", "-$2,300", "$7,513"),
    chart("Profit/loss from business", "n/a", "-$12"), chart("Taxes paid", "$4,005", "n/a"),
    beside("Estimated median house/condo value in 2016", "$201,000", "$202,000"),
    beside("Median resident age", "39.5 years", "37.5 years"),
    beside("Average household size", "2.6 people", "2.7 people"),
    f"<div><p><b><a>Estimated median household income in 2016:</a></b></p>{table('$51,340', '$53,558')}</div>",
    f"<div><div><p><b><a>Percentage of family households:</a></b></p></div>{table('1%', '2%')}</div>",
    beside("Percentage of households with unmarried partners", "7.1%", "7.2%"),
    chart("Residents with income below the poverty level in 2016", "15.5%", "16.5%"),
    chart("Residents with income below 50% of the poverty level in 2016", "6.5%", "7.5%"),
    beside("Median number of rooms in houses and condos", "5.8", "5.9"),
    beside("Median number of rooms in apartments", "4.1", "4.2"),
    single("Household received Food Stamps/SNAP in the past 12 months", "501"),
    single("Household did not receive Food Stamps/SNAP in the past 12 months", "4,502"),
    single("Houses without a mortgage", "1,503"),
    single("Median monthly owner costs for units with a mortgage", "$1,204"),
    single("Median monthly owner costs for units without a mortgage", "$405"),
    single("Unemployment", "7.1%"),
    single("Percentage of zip code residents living and working in this county", "91.2%"),
    chart("Students in private schools in grades 1 to 8 (elementary and middle school)", "9.1%", "9", "120"),
    chart("Students in private undergraduate colleges", "11.5%", "12.5%", "45"),
    """<div><ul><li><b>Races in zip code 00001:</b></li><li><ul><li>White population<span>9,001</span></li>
    <li>American Indian population<span>302</span></li></ul></li></ul></div>""",
    """<div><ul><li><b>Estimated household income distribution in 2016</b></li>
    <li><span class="badge">210</span>Less than $10,000</li><li><span class="badge">1,220</span>$10,000 to $19,999</li></ul></div>""",
    """<div><ul><li><b>Means of transportation to work in zip code 00001</b></li>
    <li><span class="badge alert-info">79.6%</span><span class="badge">4,094</span>Drove a car alone</li></ul></div>""",
    """<div><ul><li><b>Travel time to work (commute) in zip code 00001</b></li>
    <li><span>144</span>Less than 5 minutes</li><li><span>1,388</span>5 to 9 minutes</li></ul></div>""",
    """<div><h3><b>Occupation by median earnings in the past 12 months</b></h3><ul class="list-group">
    <li class="list-group-item"><span>$61,200</span><b>Legal, and support</b></li></ul></div>""",
    """<div><h3><b>Most commonly used house heating fuel</b></h3><ul class="list-group">
    <li class="list-group-item"><span>36.9%</span><b>Utility gas</b></li></ul></div>""",
    "<div><b>Fatal accident statistics in 2014:</b><ul><li><b>Fatal accident count:</b> 33</li></ul></div>",
    f"""<div><b>Mean price in 2016:</b><div><b>Detached houses:</b><div class="hgraph">{table('$295,000', '$254,000')}</div></div></div>""",
    '<div><b>Nearest zip codes:</b><a href="/zips/00002.html">00002</a>, <a href="/zips/00003.html">00003</a></div>',
    """<div><p><b><font>Notable locations in zip code 00001:</font></b>Liberty Hall <i>(A)</i>, Oak House <i>(B)</i>, <a>Display</a> </p>
    <p><b><font>Parks in zip code 00001:</font></b>Oak Park <i>(1)</i>, Elm Park <i>(2)</i>, <a>Display</a></p></div>""",
])

#: Rows of each table after page_id and, where the table has it, zip_code.
ZIP_ROWS = {
    zips.zip_geography: [("QA", "Delta", "/county/Delta_County-QA.html")],
    zips.zip_nearest_locations: [(0, "Alpha", "/city/Alpha-QA.html", 62.6)],
    zips.zip_neighbors: [(0, "00002"), (1, "00003")],
    zips.zip_cost_of_living: [(94.2,)],
    zips.zip_population: [(12345, 11000, 987)],
    zips.zip_population_by_sex: [(6000, 6345)],
    zips.zip_education: [(88.1, 30.2, 11.3, 5.4, 24.5)],
    zips.zip_marital_status: [(30.1, 45.2, 2.3, 6.4, None)],
    zips.zip_density: [(31.9, 0.1, 387.0)],
    zips.zip_housing: [(5100, 1700, 33.3, 36.4)],
    zips.zip_property_taxes: [(0.7, 1450, 0.8, 1600, 1500, 0.6, 1300, 0.9)],
    zips.zip_income_taxes: [
        ("avg_AGI", 51001, 52002, None, None), ("salary_wage", 41003, 42004, None, None),
        ("net_capital_gain_loss", 2300, 7513, "-", ""), ("profit_loss_business", None, 12, "", "-"),
        ("taxes_paid", 4005, None, None, None)],
    zips.zip_households: [
        ("median_house_condo_value", 201000, 202000), ("household_income", 51340, 53558),
        ("median_resident_age", 39.5, 37.5), ("avg_household_size", 2.6, 2.7),
        ("unmarried_partner_households", 7.1, 7.2), ("residents_below_poverty", 15.5, 16.5),
        ("residents_below_50_poverty", 6.5, 7.5), ("rooms_houses_condos", 5.8, 5.9), ("rooms_apts", 4.1, 4.2),
        ("food_stamps_received", 501, None), ("food_stamps_not_received", 4502, None),
        ("houses_wo_mortgage", 1503, None), ("owner_cost_with_mortgage", 1204, None),
        ("owner_cost_without_mortgage", 405, None)],
    zips.zip_unemployment: [(7.1,)],
    zips.zip_working_in_county: [(91.2,)],
    zips.zip_school_enrollment: [("elementary_middle_school", 120, 9.1, None), ("colleges", 45, 11.5, 12.5)],
    zips.zip_races: [("white", 9001), ("american_indian", 302)],
    zips.zip_income_distribution: [("less_than_$10,000", 210), ("$10,000_to_$19,999", 1220)],
    zips.zip_transportation: [("drove_a_car_alone", 4094, 79.6)],
    zips.zip_travel_time: [("less_than_5_minutes", 144), ("5_to_9_minutes", 1388)],
    zips.zip_occupation_earnings: [("legal_and_support", 61200)],
    zips.zip_heating_fuel: [("utility_gas", 36.9)],
    zips.zip_accidents: [("fatal_accident_count", 33)],
    zips.zip_mean_prices: [("detached_houses", 295000, 254000)],
    zips.zip_notable_locations: [("locations", 0, "Liberty Hall"), ("locations", 1, "Oak House"),
                                 ("parks", 0, "Oak Park"), ("parks", 1, "Elm Park")],
}

RACES = ["White", "Hispanic", "American Indian", "Black", "Asian", "Two or more", "Hawaiian", "Other"]

COUNTY_PAGE = "\n".join([
    '<section id="population"><b>Population:</b> 52,000 (80% urban, 20% rural); it was 41,000 in 2000</section>',
    """<section id="housing"><b>A:</b> 9,000<br/> <b>B:</b> 8,000<br/> <b>C:</b> 1,000<br/>
    <b>D:</b> 9,100 (it was 7,000 in 2000)</section>""",
    """<section id="population-density"><p><b>Land area:</b> 5,365.5 sq. mi.</p><p><b>Water area:</b> 9.2 sq. mi.</p>
    <p><b>Density:</b> 75 people per square mile</p></section>""",
    '<section id="cost-of-living"><b>Index:</b> 87.2 <b>(low)</b></section>',
    """<section id="employment-structure"><p><b>Science</b> (10.1%)</p><p><b>Health</b> (20.2%)</p><p><b>Finance</b> (n/a)</p>
    <div><ul><li><b>Private:</b> 75%</li><li><b>Government:</b> 18%</li></ul></div></section>""",
    '<section id="races"><div><ul>', *[f"<li><b>{r}</b> ({i}.5%)</li>" for i, r in enumerate(RACES)], "</ul></div></section>",
    f'<section id="median-age"><div>{table("38.1 years", "36.2 years")}</div></section>',
    """<section id="population-by-sex"><div><table><tr><td>26,100</td><td>(50.2%)</td></tr>
    <tr><td>25,900</td><td>(49.8%)</td></tr></table></div></section>""",
    '<section id="household-prices"><b>Income:</b> ($28,154 in 1999)<br/>',
    *[f"<div>{table(*pair)}</div>" for pair in (("2.60", "2.50"), ("$41,001", "$42,002"), ("$703", "$804"),
                                                ("$105,000", "$206,000"))],
    f"<blockquote><div><b>Detached houses:</b>{table('$770,000', '$420,000')}</div>",
    f"<div><b>Townhouses:</b>{table('$70,000', 'n/a')}</div></blockquote>",
    "<b>With:</b> $880<br/> <b>Without:</b> $342<br/> <b>Source:</b> census</section>",
])

COUNTY_ROWS = {
    counties.county_population: [(52000, 80.0, 20.0, 41000)],
    counties.county_housing: [(9000, 8000, 1000, 9100, 7000)],
    counties.county_density: [(5365.5, 9.2, 75.0)],
    counties.county_cost_of_living: [(87.2,)],
    counties.county_employment: [
        ("sci_man_admin_percent", "Science", 10.1), ("edu_health_social_percent", "Health", 20.2),
        ("fin_insur_rental", "Finance", None), ("priv_wage_percent", "Private:", 75.0), ("gov", "Government:", 18.0)],
    counties.county_races: [
        ("white_non_hispanic", "White", 0.5, True), ("hispanic_latino", "Hispanic", 1.5, True),
        ("american_indian_alaska", "American Indian", 2.5, True), ("black_non_hispanic", "Black", 3.5, True),
        ("asian_alone", "Asian", 4.5, True), ("two_or_more_races", "Two or more", 5.5, True),
        ("native_hawaiian_pacific_islander", "Hawaiian", 6.5, True), ("other_race", "Other", 7.5, True)],
    counties.county_median_age: [(38.1, 36.2)],
    counties.county_population_by_sex: [(26100, 50.2, 25900, 49.8)],
    counties.county_households: [(2.6, 2.5, 41001, 42002, 703, 804, 105000, 206000, 28154, 880, 342)],
    counties.county_mean_prices: [("detached_houses", "Detached houses:", 770000, 420000),
                                  ("townhouses", "Townhouses:", 70000, None)],
}


def values(df):
    return [tuple(r) for r in df.drop("page_id", "zip_code", "county_name").collect()]


@pytest.mark.parametrize("topic", ZIP_ROWS, ids=lambda f: f.__name__)
def test_zip_topic(spark, topic):
    assert values(topic(pages_df(spark, [("00001", ZIP_PAGE)]))) == ZIP_ROWS[topic]


@pytest.mark.parametrize("topic", COUNTY_ROWS, ids=lambda f: f.__name__)
def test_county_topic(spark, topic):
    assert values(topic(pages_df(spark, [("Delta_County-QA", COUNTY_PAGE)], kind="county"))) == COUNTY_ROWS[topic]


def test_topic_tables_from_one_stored_parse(spark, tmp_path):
    pages = pages_df(spark, [("00001", ZIP_PAGE), ("00002", "")])
    zips.zip_hits(pages, only_usable=False).write.parquet(str(tmp_path / "parsed"))
    parsed = spark.read.parquet(str(tmp_path / "parsed"))
    for topic in (zips.zip_population, zips.zip_races, zips.zip_households):
        table = topic(parsed)
        assert values(table) == ZIP_ROWS[topic]
        assert "MapInArrow" not in table._jdf.queryExecution().toString()

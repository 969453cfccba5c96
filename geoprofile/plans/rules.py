"""Extraction rule catalogues for ZIP-code and county profile pages.

A rule is ``(rule_id, shape, label, params)``.  ``shape`` names one of the
ways a value is located on a page (see :mod:`geoprofile.functions.pagetree`);
``label`` is the exact, case-sensitive text that marks it (or the section id
for county pages).  Rules are data: callers may pass their own, for example
with another year in a label.

The field tables below also record each value's display format, its key
style for list blocks, and whether the profile requires it.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Field:
    """One extracted value of a profile page."""

    name: str
    shape: str
    label: str
    fmt: str
    required: bool = False
    key_style: str | None = None
    params: tuple = field(default_factory=tuple)

    def rule(self, label_year: dict | None = None):
        label = self.label
        for old, new in (label_year or {}).items():
            label = label.replace(old, new)
        return (self.name, self.shape, label, dict(self.params))


R, O = True, False

# ZIP page values read as the text node right after their label
# (name, label, format, required).
ZIP_SINGLE = [
    Field("cost_of_living", "NEXT", "Mar. 2016 cost of living index in zip code", "number", R),
    Field("population_2016", "NEXT", "Estimated zip code population in 2016", "count", R),
    Field("population_2010", "NEXT", "Zip code population in 2010", "count", R),
    Field("population_2000", "NEXT", "Zip code population in 2000", "count", R),
    Field("males", "NEXT", "Males:", "count", R),
    Field("females", "NEXT", "Females:", "count", R),
    Field("high_school_higher", "NEXT", "High school or higher", "percent", O),
    Field("bachelor_higher", "NEXT", "Bachelor's degree or higher", "percent", O),
    Field("graduate_professional", "NEXT", "Graduate or professional degree", "percent", O),
    Field("unemployed", "NEXT", "Unemployed", "percent", O),
    Field("mean_travel_time_work", "NEXT", "Mean travel time to work (commute)", "unit", O),
    Field("never_married", "NEXT", "Never married", "percent", O),
    Field("now_married", "NEXT", "Now married", "percent", O),
    Field("separated", "NEXT", "Separated", "percent", O),
    Field("widowed", "NEXT", "Widowed", "percent", O),
    Field("divorced", "NEXT", "Divorced", "percent", O),
    Field("land_area", "NEXT", "Land area", "unit", R),
    Field("water_area", "NEXT", "Water area", "unit", R),
    Field("population_density", "NEXT", "Population density", "unit", R),
    Field("houses_condos", "NEXT", "Houses and condos", "count", O),
    Field("renter_apts", "NEXT", "Renter-occupied apartments", "count", O),
    Field("housing_w_mort", "NEXT",
          "Median real estate property taxes paid for housing units with mortgages in 2016",
          "money-percent", O),
    Field("housing_wo_mort", "NEXT",
          "Median real estate property taxes paid for housing units with no mortgage in 2016",
          "money-percent", O),
    Field("food_stamps_received", "NEXT",
          "Household received Food Stamps/SNAP in the past 12 months", "count", R),
    Field("food_stamps_not_received", "NEXT",
          "Household did not receive Food Stamps/SNAP in the past 12 months", "count", R),
    Field("had_birth", "NEXT", "Women who had a birth in the past 12 months", "count-note", R),
    Field("had_no_birth", "NEXT", "Women who did not have a birth in the past 12 months",
          "count-note", R),
    Field("housing_units", "NEXT", "Housing units in zip code", "count-note", R),
    Field("houses_wo_mortgage", "NEXT", "Houses without a mortgage", "count", R),
    Field("owner_cost_with_mortgage", "NEXT",
          "Median monthly owner costs for units with a mortgage", "money", R),
    Field("owner_cost_without_mortgage", "NEXT",
          "Median monthly owner costs for units without a mortgage", "money", R),
    Field("unemployment", "NEXT", "Unemployment", "percent", R),
    Field("residents_working_in_county", "NEXT",
          "Percentage of zip code residents living and working in this county", "percent", R),
    Field("school_elementary_middle_number", "NEXT",
          "Students in private schools in grades 1 to 8 (elementary and middle school)",
          "count", O),
    Field("school_high_school_number", "NEXT",
          "Students in private schools in grades 9 to 12 (high school)", "count", O),
    Field("school_colleges_number", "NEXT",
          "Students in private undergraduate colleges", "count", O),
]

# ZIP page values read as a local/state pair from a two-row table.
ZIP_PAIRS = [
    Field("renters", "WRAP", "% of renters", "percent", O),
    Field("property_taxes", "CHART", "Real estate property taxes paid for housing units in 2016",
          "percent-money", O),
    Field("avg_AGI", "CHART", "Average Adjusted Gross Income (AGI) in 2012", "money", O),
    Field("salary_wage", "CHART", "Salary/wage", "money", O),
    Field("taxable_interest", "CHART", "Taxable interest for individuals", "money", O),
    Field("ordinary_dividends", "CHART", "Ordinary dividends", "money", O),
    Field("net_capital_gain_loss", "CHART", "Net capital gain/loss in AGI", "signed", O),
    Field("profit_loss_business", "CHART", "Profit/loss from business", "signed", O),
    Field("retirement_arrangement", "CHART",
          "Taxable individual retirement arrangement distribution", "money", O),
    Field("itemized_deductions", "CHART", "Total itemized deductions", "money", O),
    Field("charity_contributions", "CHART", "Charity contributions", "money", O),
    Field("taxes_paid", "CHART", "Taxes paid", "money", O),
    Field("earned_income", "CHART", "Earned income credit", "money", O),
    Field("median_house_condo_value", "ANY", "Estimated median house/condo value in 2016", "money", R),
    Field("median_resident_age", "ANY", "Median resident age", "unit", R),
    Field("avg_household_size", "ANY", "Average household size", "unit", R),
    Field("household_income", "UP", "Estimated median household income in 2016", "money", R),
    Field("family_households", "TABLE", "Percentage of family households", "percent", R),
    Field("unmarried_partner_households", "TABLE",
          "Percentage of households with unmarried partners", "percent", R),
    Field("residents_below_poverty", "CHART",
          "Residents with income below the poverty level in 2016", "percent", R),
    Field("residents_below_50_poverty", "CHART",
          "Residents with income below 50% of the poverty level in 2016", "percent", R),
    Field("rooms_houses_condos", "TABLE", "Median number of rooms in houses and condos", "number", R),
    Field("rooms_apts", "TABLE", "Median number of rooms in apartments", "number", R),
    Field("school_elementary_middle_pct", "CHART",
          "Students in private schools in grades 1 to 8 (elementary and middle school)",
          "percent", O),
    Field("school_high_school_pct", "CHART",
          "Students in private schools in grades 9 to 12 (high school)", "percent", O),
    Field("school_colleges_pct", "CHART", "Students in private undergraduate colleges",
          "percent", O),
]

# ZIP page list blocks: labels paired with values by position
# (name, shape, label, value format, key style).
ZIP_LISTS = [
    Field("races", "LI_NESTED", "Races in zip code", "count", O, "race"),
    Field("mean_price", "TITLED", "Mean price in 2016", "money", O, "price"),
    Field("income", "LI_BADGE", "household income distribution in 2016", "count", O, "plain"),
    Field("transportation", "LI_DUAL", "Means of transportation to work in zip code",
          "count", O, "plain"),
    Field("travel_time", "LI", "Travel time to work (commute) in zip code", "count", O, "plain"),
    Field("occupation", "GROUP", "Occupation by median earnings in the past 12 months",
          "money", O, "no-comma"),
    Field("accidents", "UL", "Fatal accident statistics in 2014", "count", O, "no-colon"),
    Field("heating_fuel", "GROUP", "Most commonly used house heating fuel", "percent", O,
          "no-comma"),
]

ZIP_OTHER = [
    Field("header", "HEADER", "", "text", O, params=(("class_token", "alert"),)),
    Field("nearest_zips", "LINKS", "Nearest zip codes", "text", O,
          params=(("href_contains", "zips"),)),
    Field("notable", "NOTABLE", "Notable locations in zip code", "text", O),
]

ZIP_FIELDS = {f.name: f for f in ZIP_SINGLE + ZIP_PAIRS + ZIP_LISTS + ZIP_OTHER}

# Optional ZIP values and blocks, for coverage reporting.
ZIP_OPTIONAL = [f.name for f in ZIP_SINGLE + ZIP_PAIRS + ZIP_LISTS if not f.required]

# County page sections read by position (all county values are required).
COUNTY_SECTIONS = [
    "population", "housing", "population-density", "cost-of-living", "employment-structure",
    "races", "median-age", "population-by-sex", "household-prices",
]

# Names given by position to county list items, in page order.
COUNTY_INDUSTRIES = ["sci_man_admin_percent", "edu_health_social_percent", "fin_insur_rental"]
COUNTY_WORKER_TYPES = ["priv_wage_percent", "gov", "self", "unpaid"]
COUNTY_RACES = [
    "white_non_hispanic", "hispanic_latino", "american_indian_alaska", "black_non_hispanic",
    "asian_alone", "two_or_more_races", "native_hawaiian_pacific_islander", "other_race",
]
COUNTY_DWELLINGS = ["detached_houses", "townhouses", "units_2", "units_3_to_4",
                    "units_5_or_more", "mobilehomes_boats"]
COUNTY_HOUSEHOLD_PAIRS = [  # (name, div position, format)
    ("avg_household_size", 1, "number"),
    ("median_household_income", 2, "money"),
    ("median_apt_contract_rent", 3, "money"),
    ("median_house_condo_value", 4, "money"),
]


def zip_rules(names=None, label_year: dict | None = None):
    """Rules for the named ZIP fields (all when ``names`` is None)."""
    fields = ZIP_FIELDS.values() if names is None else [ZIP_FIELDS[n] for n in names]
    return [f.rule(label_year) for f in fields]


def county_rules(sections=None):
    """Rules for the named county sections (all when ``sections`` is None)."""
    return [("sec." + s, "SECTION", s, {}) for s in (sections or COUNTY_SECTIONS)]

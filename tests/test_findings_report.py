"""The findings report has its eighteen rows in order and each sentence
states the values of its finding."""

from compare import data_dir
from forkline.plans import findings
from forkline.sources.tables import Tables


def test_report_rows_and_values(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rows = findings.findings_report(t).collect()
    assert [r.position for r in rows] == list(range(1, 19))
    assert tuple(r.topic for r in rows) == findings.TOPICS
    text = {r.topic: r.text for r in rows}

    def one(finding, *tables):
        return finding(*[t[name] for name in tables]).first()

    peak = one(findings.finding_peak_hours, "food_orders")
    meal = one(findings.finding_meal_share, "food_orders")
    areas = one(findings.finding_area_extremes, "deliveries", "food_orders", "restaurants")
    late = one(findings.finding_late_rate, "deliveries", "food_orders", "restaurants")
    top = one(findings.finding_top_restaurant, "food_orders", "restaurants")
    mean = one(findings.finding_restaurant_mean, "food_orders", "restaurants")
    segments = one(findings.finding_segment_contrast, "customers", "food_orders")
    active = one(findings.finding_active_rate, "customers", "food_orders")
    lift = one(findings.finding_subscription_lift, "food_orders", "customers")
    fee = one(findings.finding_fee_savings, "food_orders", "customers")
    vehicles = one(findings.finding_best_vehicles, "deliveries", "drivers")
    cuisines = one(findings.finding_top_cuisines, "food_orders", "restaurants")
    day = one(findings.finding_busiest_day, "food_orders")
    weekend = one(findings.finding_weekend_share, "food_orders")
    stated = {
        "peak_hour": [peak.busiest_hour, peak.busiest_hour_orders],
        "peak_value_hour": [peak.top_value_hour, peak.top_value_hour_aov],
        "meal_share": [f"{meal.lunch_share * 100:.1f}%", f"{meal.dinner_share * 100:.1f}%"],
        "fastest_area": [areas.fastest_area, areas.fastest_minutes],
        "slowest_area": [areas.slowest_area, areas.slowest_minutes],
        "late_rate": [f"{late.mean_late_percentage:.1f}%"],
        "top_restaurant": [top.restaurant_id, top.name, top.cuisine, top.order_count, top.total_revenue],
        "restaurant_mean": [mean.top20_mean_orders],
        "segment_contrast": list(segments),
        "active_rate": [f"{active.mean_active_pct:.1f}%"],
        "subscription_lift": [f"{lift.orders_per_customer_lift * 100:+.1f}%", f"{lift.aov_difference:+.2f}"],
        "fee_savings": [fee.fee_savings],
        "fastest_vehicle": [vehicles.fastest_vehicle, vehicles.fastest_minutes],
        "best_rated_vehicle": [vehicles.best_rated_vehicle, vehicles.best_rating],
        "top_cuisine": [cuisines.top_cuisine, cuisines.top_cuisine_orders, cuisines.top_cuisine_restaurants],
        "top_value_cuisine": [cuisines.top_value_cuisine, cuisines.top_value_aov],
        "busiest_day": [day.busiest_day, day.busiest_day_orders, day.top_value_day, day.top_value_day_aov],
        "weekend_share": [f"{weekend.weekend_share * 100:.1f}%"],
    }
    assert set(stated) == set(findings.TOPICS)
    for topic, values in stated.items():
        for value in values:
            assert (f"{value:.2f}" if isinstance(value, float) else str(value)) in text[topic], (topic, value)


def test_report_keeps_rows_without_values(spark):
    from tiny import TinyTables

    # made-up tables with no orders at all
    t = TinyTables(spark, customers=[{"customer_id": "c1", "segment": "New"}])
    rows = findings.findings_report(t).collect()
    assert len(rows) == 18 and all(r.text for r in rows)

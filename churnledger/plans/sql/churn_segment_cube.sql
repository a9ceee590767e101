SELECT
    CAST(grouping(region, age_group, acquisition_channel, contract_length_months) AS INT)
        AS rolled_up,
    region, age_group, acquisition_channel, contract_length_months, count(*) AS customers,
    count(cancellation_date) AS churned, count(cancellation_date) / count(*) AS churn_rate,
    CAST(coalesce(sum(monthly_fee) FILTER (cancellation_date IS NOT NULL), 0) AS DOUBLE)
        AS lost_fees
FROM customers JOIN subscriptions USING (customer_id)
GROUP BY CUBE (region, age_group, acquisition_channel, contract_length_months)
HAVING count(*) > 0

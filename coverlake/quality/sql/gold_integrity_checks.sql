WITH customers AS {{gold_customers}},
addresses AS {{gold_addresses}},
agents AS {{gold_agents}},
policies AS {{gold_policies}},
claims AS {{gold_claims}}
UNPIVOT (
    SELECT
        (SELECT count(*) FROM customers) AS GOLD_CUSTOMERS,
        (SELECT count(*) FROM addresses) AS GOLD_ADDRESSES,
        (SELECT count(*) FROM agents) AS GOLD_AGENTS,
        (SELECT count(*) FROM policies) AS GOLD_POLICIES,
        (SELECT count(*) FROM claims) AS GOLD_CLAIMS,
        (SELECT count(*) FROM policies ANTI JOIN customers USING (customer_id))
            AS orphan_policies_customer,
        (SELECT count(*) FROM policies ANTI JOIN agents USING (agent_id)) AS orphan_policies_agent,
        (SELECT count(*) FROM addresses ANTI JOIN customers USING (customer_id)) AS orphan_addresses,
        (SELECT count(*) FROM claims SEMI JOIN policies USING (policy_number)) AS claims_with_policy,
        (SELECT count(*) FROM claims ANTI JOIN policies USING (policy_number)) AS claims_orphan
) ON COLUMNS(*) INTO NAME check_name VALUE cnt

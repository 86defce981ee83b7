WITH customers AS {{curated_customers}},
addresses AS {{curated_addresses}},
agents AS {{curated_agents}},
policies AS {{curated_policies}},
claims AS {{curated_claims}}
UNPIVOT (
    SELECT
        (SELECT count(*) FROM customers) AS customers,
        (SELECT count(*) FROM addresses) AS addresses,
        (SELECT count(*) FROM agents) AS agents,
        (SELECT count(*) FROM policies) AS policies,
        (SELECT count(*) FROM claims) AS claims,
        (SELECT count(*) FROM policies ANTI JOIN customers USING (customer_id))
            AS "orphan_policies (no customer)",
        (SELECT count(agent_id) FROM policies ANTI JOIN agents USING (agent_id))
            AS "orphan_policies (no agent)",
        (SELECT count(*) FROM addresses ANTI JOIN customers USING (customer_id))
            AS "orphan_addresses (no customer)",
        (SELECT count(*) FROM claims ANTI JOIN policies USING (policy_number))
            AS "orphan_claims (no policy)",
        (SELECT count(customer_id) FROM claims ANTI JOIN customers USING (customer_id))
            AS "orphan_claims (no customer)"
) ON COLUMNS(*) INTO NAME check_name VALUE cnt

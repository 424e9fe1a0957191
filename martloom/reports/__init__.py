"""Read-only reports on partners, agreements, interventions and people, across all tenants."""

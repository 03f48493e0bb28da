"""Output sinks: warehouse tables, keyed tables, text exports and published copies."""

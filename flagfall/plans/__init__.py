"""Pipeline jobs: monthly and bulk loads, warehouse tables, the star schema and the date-window job."""

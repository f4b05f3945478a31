"""Full-table analytics that complement the top-10 reports."""

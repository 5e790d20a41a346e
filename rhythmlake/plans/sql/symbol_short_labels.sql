-- Shared CTE: short label of each symbol.
short_labels(sym, label) AS (
    VALUES ('N', 'Normal'), ('L', 'LBBB'), ('R', 'RBBB'), ('A', 'Atrial premature'), ('V', 'Ventricular premature'),
           ('F', 'Fusion'), ('/', 'Paced'), ('~', 'Signal quality'), ('Q', 'Unclassifiable'), ('f', 'Fusion paced'),
           ('!', 'Ventricular flutter')
)

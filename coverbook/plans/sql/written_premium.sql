-- The premium of the whole book and of the sale year 2024.
SELECT sum(premium)::DECIMAL(28, 2) AS total_premium,
       (sum(premium) FILTER (year(purchase_date) = 2024))::DECIMAL(28, 2) AS total_premium_2024
FROM policies
